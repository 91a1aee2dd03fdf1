"""Quality rules kept as a ledger: every rule is evaluated once, its verdict stored as one bit.

A document's measurements and failure bits are written once. A policy is a
named set of rules, so applying another policy version, or asking what one
rule costs, is a bitwise test on the stored bits and never reads a text again.
Runs on built-in Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import let

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Rule name to the condition under which a document fails it. A rule's bit is its position here,
# so new rules are added at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "mostly_symbols": "100 * n_symbols > 25 * word_chars",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 60 * n_lines",
    "unusual_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

# Versions are never changed once used; a change of mind is a new version.
POLICIES = {
    "v1": ("too_few_words", "repeated_phrases"),
    "v2": ("too_few_words", "repeated_phrases", "mostly_symbols", "repeated_lines", "unusual_word_length"),
}

BLANK_CHARS = " \t\n\x0b\x0c\r"


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text, first occurrences included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(sorted_windows: Column) -> Column:
            again = F.filter(
                sorted_windows,
                lambda w, i: (F.get(sorted_windows, i - 1)["h"] == w["h"]) | (F.get(sorted_windows, i + 1)["h"] == w["h"]),
            )
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

        # Most texts repeat no window; only the others are sorted.
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(placed, repeated)).otherwise(0)

    hashes = F.transform(
        F.slice(words, F.lit(1), F.size(words) - 2),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) >= 4, let(hashes, covered)).otherwise(0)


def _measured(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANK_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return let(
            lines,
            lambda ln: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                F.size(ln).cast("bigint").alias("n_lines"),
                (F.size(ln) - F.size(F.array_distinct(ln))).cast("bigint").alias("n_dup_lines"),
                _repeated_words(w).cast("bigint").alias("n_repeat_words"),
            ),
        )

    return let(words, counts)


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed``, a bit for each rule of ``RULES`` that the text fails.

    Null and empty texts measure 0 everywhere. Windows are compared by a
    64-bit hash. Every row gets a row, repeated ones too. Columns of the
    input named like a measurement or ``failed`` are replaced.
    """
    clash = [c for c in docs.columns if c in (*MEASURES, "failed") and c != text]
    measured = docs.withColumn("_measures_of_text", let(F.coalesce(F.col(f"`{text}`"), F.lit("")), _measured)).drop(*clash)
    flat = measured.select("*", *[F.col("_measures_of_text")[m].alias(m) for m in MEASURES]).drop("_measures_of_text")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return flat.withColumn("failed", failed.cast("bigint"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those it alone rejects.

    ``only_reason`` is how many more documents the policy would keep without
    the rule. One pass over the stored bits; an empty ledger gives zeros.
    """
    mask, order = policy_mask(policy), list(RULES)
    under = F.col("failed").bitwiseAND(F.lit(mask))
    sums = []
    for rule in POLICIES[policy]:
        bit = 1 << order.index(rule)
        sums += [F.count_if(under.bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_fails"),
                 F.count_if(under == bit).alias(f"{rule}_only")]
    rows = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_fails").alias("fails"), F.col(f"{rule}_only").alias("only_reason"))
        for rule in POLICIES[policy]
    ])
    return ledger.agg(*sums).select(F.inline(rows))
