"""Personal data in text: patterns propose spans, checksums confirm them, context moves their score.

Runs on built-in Spark functions only, so every step stays in the JVM and no
row leaves its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import let, running_totals

FINDING = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


@dataclass(frozen=True)
class Detector:
    """How one kind of personal data is proposed, confirmed and scored.

    ``pattern`` never gives up characters it has taken (possessive
    quantifiers), so matching takes linear time and constant stack.
    ``hint`` is a cheap test that rules a text out before the pattern runs.
    ``score`` is given to a confirmed span; a context word within
    ``reach`` characters before it adds ``context_gain``.
    """

    kind: str
    pattern: str
    confirm: str
    hint: str
    score: float
    context: str = ""
    context_gain: float = 0.4


# The first four kinds are kept on their pattern and checksum alone; the others
# are looser patterns that need a checksum or a context word to pass.
DETECTORS = (
    Detector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "any", "@", 1.0,
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "octets", "[0-9]\\.[0-9]", 1.0),
    Detector(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
        "luhn", "[0-9]", 1.0,
    ),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone_digits", "\\+[0-9]", 1.0),
    Detector("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
             "mod97", "[A-Z]{2}[0-9]{2}", 0.8, r"(?i)\b(iban|account|konto|cuenta|compte)\b"),
    Detector("short_card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,14}+(?![\x20-]?[0-9])",
             "luhn", "[0-9]", 0.2, r"(?i)\b(card|karte|tarjeta|carte|amex|visa)\b"),
    Detector("local_phone", r"(?<![0-9+(.-])\(?[0-9]{2,5}+\)?[\x20/-][0-9]{3,4}+[\x20-]?[0-9]{3,5}+(?![0-9.-])",
             "any", "[0-9]", 0.2, r"(?i)\b(phone|tel|telefon|tel[eé]fono|t[eé]l[eé]phone|call|mobile)\b"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """ISO 7064 check of an account number: letters count as 10 to 35, the first four characters go last."""
    packed = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(packed, F.lit(5)), F.substring(packed, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(add(a, c))) == 1


def _confirmed(check: str, value: Column) -> Column:
    if check == "octets":
        return F.forall(
            F.split(value, r"\."),
            lambda part: F.regexp_replace(part, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
        )
    if check == "luhn":
        return F.call_function("luhn_check", _digits(value))
    if check == "phone_digits":
        return F.length(_digits(value)).between(8, 15)
    if check == "mod97":
        return _mod97(value)
    return F.lit(True)


def _findings(text: Column, detector: Detector, reach: int, threshold: float) -> Column:
    pattern = F.lit(detector.pattern)
    none = F.array().cast(FINDING)

    def located(matches: Column) -> Column:
        gaps = F.split(text, detector.pattern, -1)
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches,
                           lambda gap, m: (F.length(gap) + F.length(m)).cast("bigint"))
        ends = let(steps, lambda s: F.zip_with(running_totals(s), s, lambda before, step: before + step))
        spans = F.zip_with(matches, ends, lambda m, end: F.struct(m.alias("value"), (end - F.length(m)).alias("start"), end.alias("end")))
        return F.transform(F.filter(spans, lambda s: _confirmed(detector.confirm, s["value"])), scored)

    def scored(span: Column) -> Column:
        score = F.lit(detector.score)
        if detector.context:
            first = F.greatest(span["start"] - reach, F.lit(0))
            before = F.substr(text, (first + 1).cast("int"), (span["start"] - first).cast("int"))
            score = score + F.when(before.rlike(detector.context), detector.context_gain).otherwise(0.0)
        return F.struct(F.lit(detector.kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    hinted = F.contains(text, F.lit("@")) if detector.hint == "@" else text.rlike(detector.hint)
    found = let(F.regexp_extract_all(text, pattern, F.lit(0)),
                lambda m: F.when(F.size(m) > 0, located(m)).otherwise(none))
    return F.when(hinted, F.filter(found, lambda s: s["score"] >= threshold)).otherwise(none)


def find_personal_data(
    docs: DataFrame, text: str = "text", out: str = "findings", reach: int = 40, threshold: float = 0.5
) -> DataFrame:
    """Add ``out``: the personal data found in each text, as (kind, start, end, score).

    Offsets count code points and ``end`` is exclusive. Spans are listed by
    kind in the order of ``DETECTORS``, then by start. Spans of one kind
    never overlap; spans of different kinds may. Null and empty texts have no
    findings. All other columns and repeated rows pass through; a column
    already named ``out`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = let(whole, lambda t: F.concat(*[_findings(t, d, reach, threshold) for d in DETECTORS]))
    return docs.withColumn(out, found)


def finding_labels(findings: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of the findings, comma-joined; only of ``kinds`` when given."""
    chosen = F.filter(findings, lambda s: s["kind"].isin(*kinds)) if kinds else findings
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
