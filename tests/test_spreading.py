import math

from pyspark.sql import functions as F
from gridcast.operators.parallel import fit_partitions, spread
from gridcast.plans import workspace


def test_fits_stay_spread_where_rows_are_hashed_on_the_same_columns(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(fit_partitions(spark.range(1))))
        series = spark.range(2_000).groupBy((F.col("id") % 500).alias("series")).agg(F.sum("id").alias("total"))
        used = spread(series, "series").select(F.spark_partition_id().alias("p")).distinct().count()
        assert used > fit_partitions(series) / 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shuffles_start_with_many_partitions_unless_the_user_sets_their_number(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    try:
        spark.conf.unset(name)
        workspace.prepare_session(spark)
        assert spark.conf.get(name) == "1000"
        spark.conf.set(name, "50")
        workspace.prepare_session(spark)
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
