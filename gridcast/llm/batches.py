"""Arrow batches cut into slices of bounded text size, so memory does not depend on batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2_000_000


def text_slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of a batch whose texts have about ``most`` bytes, with the texts as binary; null becomes empty.

    A text longer than ``most`` bytes comes in a part of its own, whole.
    """
    texts = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(ends, ends[row] + most, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield batch.slice(row, last - row), texts.slice(row, last - row)
        row = last


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; the last offset is the end."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.empty(0, np.uint8), ends - ends[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def add_columns(docs: DataFrame, schema: str, text: str, make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``docs`` with the columns of ``schema`` computed from its texts, in Arrow batches.

    ``make`` runs once in each task and returns the function from a slice of
    texts to one list or array per new column. Every other column passes
    through; columns named like a new one are replaced.
    """
    new = T._parse_datatype_string(schema)
    kept = docs.drop(*[f.name for f in new if f.name != text])
    names = [f"c{i}" for i in range(len(kept.columns))]
    at = kept.columns.index(text)
    added = [f"n{i}" for i in range(len(new))]
    out = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, kept.schema)]
                       + [T.StructField(n, f.dataType) for n, f in zip(added, new)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        kinds = [to_arrow_type(f.dataType) for f in new]
        for batch in batches:
            for rows, texts in text_slices(batch, names[at]):
                columns = [pa.array(c, kind) for c, kind in zip(compute(texts), kinds)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*names, *added])

    mapped = kept.toDF(*names).mapInArrow(run, out)
    return mapped.toDF(*kept.columns, *[f.name for f in new])
