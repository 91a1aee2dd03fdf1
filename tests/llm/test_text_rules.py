"""Personal data, quality rules and source mixing against plain Python versions."""

import collections
import random
import re

from pyspark.sql import functions as F

from gridcast.llm.mixing import mix, mixture_plan, planned, sized
from gridcast.llm.personal_data import find_personal_data, finding_labels
from gridcast.llm.quality_ledger import passes, quality_ledger, rule_ablation

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_findings(text):
    found = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


def test_personal_data_matches_plain_patterns(documents):
    # Numbers and addresses are made up for the test.
    rng = random.Random(1)
    parts = ["a", "b", "1", "2", "0", ".", "@", "-", " ", "+", "_", "(", "é", "😀", "4111111111111111", "10.0.0.1", "a@b.c"]
    texts = [None, "", "1" * 30_000, "a@b" + ".c" * 9_000, "a@b.c 1.2.3.4 " * 700]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(2_000)]
    rows = find_personal_data(documents(texts, "findings")).select("doc_id", finding_labels(F.col("findings"), tuple(KINDS)).alias("s"))
    assert {r.doc_id: r.s for r in rows.collect()} == {i: plain_findings(t) for i, t in enumerate(texts)}


def test_checksums_and_context_words_admit_further_kinds(documents):
    # Account and telephone numbers are made up for the test.
    texts = ["iban DE89 3704 0044 0532 0130 00", "iban DE88 3704 0044 0532 0130 00", "phone (030) 123-4567", "sizes (030) 123-4567"]
    found = find_personal_data(documents(texts)).orderBy("doc_id").select(finding_labels(F.col("findings")).alias("s"))
    assert [r.s for r in found.collect()] == ["iban:5:32", "", "local_phone:6:20", ""]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    times = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_bits(documents):
    rng = random.Random(2)
    parts = ["a ", "b ", "c\n", "d\t", "é", "|", "😀", " "]
    texts = [None, "", " ", "\n\n", "a a a a", "x " * 20_000] + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(1_000)]
    ledger = quality_ledger(documents(texts, "failed")).cache()
    rows = {r.doc_id: r for r in ledger.withColumn("ok", passes("v1")).collect()}
    for i, text in enumerate(texts):
        r, (words, *_, repeated) = rows[i], plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text)
        assert r.ok == (words >= 50 and 100 * repeated <= 50 * words)
    only = {r.rule: r.only_reason for r in rule_ablation(ledger, "v1").collect()}
    assert only["repeated_phrases"] == 1 and only["too_few_words"] > 900


def water_levels(sizes, weights=(5, 2, 1)):
    free, rest, out = set(range(len(sizes))), float(sum(sizes)), [0.0] * len(sizes)
    weight = [weights[i % 3] for i in range(len(sizes))]
    while free:
        share = rest / sum(weight[i] for i in free)
        full = {i for i in free if share * weight[i] > 3 * sizes[i]}
        if not full:
            for i in free:
                out[i] = share * weight[i]
            break
        for i in full:
            out[i] = 3.0 * sizes[i]
            rest -= out[i]
        free -= full
    return out


def test_mixture_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 9), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(4_000)] + [(None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = sized(docs, keep=("doc_id",)).checkpoint()
    taken = planned(sizes, mixture_plan(sizes)).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("times") * F.col("size")).alias("words"), F.max("times").alias("most")
    ).collect()
    taken.sort(key=lambda r: (r.source is None, r.source))
    assert [r.target for r in taken] == [x for x in water_levels([r["size"] for r in taken])]
    assert all(abs(r.words - r.target) <= 9 and r.most <= 3 for r in taken)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect(), key=str) == sorted(mix(docs).collect(), key=str)
    assert mix(docs.limit(0)).count() == 0
