"""Mix sources to target weights by hash thresholds.

Every document hashes to a fixed point of [0, 2^63). A source with a budget
takes the documents below a threshold. The threshold is found by histograms:
sum the sizes per source and hash bucket, find the bucket in which the budget
is met, and split only that bucket further. Nothing is sorted, and a larger
budget takes a superset of the documents of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.columns import word_count

BITS, LEVELS, POINT_BITS = 12, 3, 63
# Per-source tables of up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 100_000


def _prefix(point: Column, level: int) -> Column:
    return F.shiftrightunsigned(point, POINT_BITS - BITS * level)


def sized(docs: DataFrame, text: str = "text", source: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns with each row's source, size in words and hash point."""
    point = F.shiftrightunsigned(F.xxhash64(*[F.col(f"`{c}`") for c in (*keep, text)]), 1)
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{source}`").alias("source"),
                       word_count(F.col(f"`{text}`")).alias("size"), point.alias("point"))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join the per-source table; broadcast only when its counted rows are few."""
    side = per_source.withColumnRenamed("source", "_source")
    if per_source.count() <= BROADCAST_ROWS:
        side = F.broadcast(side)
    return rows.join(side, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def targets(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most: float = 3.0) -> DataFrame:
    """Per source: its size and how many words the mix should take from it.

    Sources in code-point order, null last, get ``weights`` in turn. Together
    they share ``share`` of all words; no source is asked for more than
    ``most`` times its size, and what it cannot give is shared by weight
    among the others. The windows see one row per source.
    """
    every = Window.partitionBy()
    ranked = (
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights)))
        .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
    )
    # Sources fill up in order of cap / weight: the level is the share per unit of weight once all before are full.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("turn")).rowsBetween(Window.unboundedPreceding, -1)
    from_here = Window.orderBy(F.col("cap") / F.col("weight"), F.col("turn")).rowsBetween(0, Window.unboundedFollowing)
    levels = ranked.withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    )
    fits = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(every)).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mixture_plan(rows: DataFrame, **options) -> DataFrame:
    """Per source: size, target, whole copies of every document, and the threshold of the last partial copy.

    ``rows`` comes from ``sized`` and is read several times, so give a stored
    table. Options are those of ``targets``. Sources without words get target 0.
    """
    wanted = targets(rows, **options)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (
        wanted.withColumn("copies", copies.cast("bigint"))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("bigint")).withColumn("below", F.lit(0).cast("bigint"))
        .withColumn("inside", F.col("source_size"))
        .checkpoint()
    )
    for level in range(1, LEVELS + 1):
        inside = _with_source(rows, plan.select("source", "prefix"))
        sums = (
            inside.where(_prefix(F.col("point"), level - 1) == F.col("prefix"))
            .groupBy("source", _prefix(F.col("point"), level).alias("bucket")).agg(F.sum("size").alias("words"))
        )
        so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        met = (
            _with_source(sums, plan.select("source", "rest", "below"))
            .withColumn("upto", F.col("below") + F.sum("words").over(so_far))
            .where(F.col("upto") > F.col("rest"))
            .groupBy("source").agg(F.min(F.struct("bucket", "upto", "words")).alias("met"))
            .select(F.col("source").alias("_source"), "met")
        )
        plan = (
            plan.join(met, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("prefix", F.coalesce(F.col("met.bucket"), F.lit(0)))
            .withColumn("below", F.coalesce(F.col("met.upto") - F.col("met.words"), F.lit(0)))
            .withColumn("inside", F.coalesce(F.col("met.words"), F.lit(0)))
            .drop("met").checkpoint()
        )
    # The last bucket holds a document or two: take it when that comes nearer to the target.
    nearer = (F.col("rest") - F.col("below")) * 2 > F.col("inside")
    return plan.select("source", "source_size", "target", "copies", (F.col("prefix") + nearer.cast("bigint")).alias("cut"))


def times_taken(point: str = "point") -> Column:
    """How often the mix takes a row that carries its source's plan."""
    return F.col("copies") + (_prefix(F.col(point), LEVELS) < F.col("cut")).cast("bigint")


def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``sized`` with their source's plan and ``times``, how often each is taken."""
    return _with_source(rows, plan).withColumn("times", times_taken())


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The documents the mix takes, repeated as often as it takes them, with unchanged columns.

    The choice depends only on key and text: reruns agree, and rows that
    repeat both share one decision. Null sources form a source of their own;
    null and empty texts have size 0 and follow their source's threshold. An
    empty table gives an empty one.
    """
    plan = mixture_plan(sized(docs, text, source, (key,)).select("source", "size", "point").checkpoint(), **options)
    names = docs.columns
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(f"`{source}`").alias("source"),
        F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")), 1).alias("point"),
    )
    taken = planned(packed, plan).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times")))).select("row.*")
