"""Column helpers of the operators that run on built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by the space and the control characters tab to carriage return.
BLANKS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column used inside a lambda function is otherwise computed again for
    every element the lambda sees.
    """
    return F.transform(F.array(value), body)[0]


def running_totals(lengths: Column, block: int = 256) -> Column:
    """For each element of an array of numbers, the sum of all elements before it.

    Sums whole blocks first, so an array of n elements takes about n * block / 2
    steps instead of n * n / 2.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def with_blocks(values: Column) -> Column:
        count = F.ceil(F.size(values) / F.lit(block)).cast("int")
        blocks = F.transform(
            F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")),
            lambda b: total(F.slice(values, b * block + 1, F.lit(block))),
        )
        starts = let(blocks, lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))))
        return let(
            starts,
            lambda begun: F.transform(
                values,
                lambda _, i: F.get(begun, F.floor(i / block).cast("int"))
                + total(F.slice(values, (F.floor(i / block) * block).cast("int") + 1, (i % block).cast("int"))),
            ),
        )

    return let(lengths, with_blocks)


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for null and empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("bigint")
