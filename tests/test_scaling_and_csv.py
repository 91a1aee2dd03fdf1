import os
import tempfile
from gridcast.sources.csv import coerce_numeric, read_series_csv, select_series


def _split(spark, train, test):
    rows = [("p", i, float(v), "train") for i, v in enumerate(train)]
    rows += [("p", len(train) + i, float(v), "test") for i, v in enumerate(test)]
    return spark.createDataFrame(rows, "point_code string, t int, x double, split string")


def test_read_series_csv_types_and_drops_bad_times(spark):
    folder = tempfile.mkdtemp(prefix="gridcast-csv-")
    path = os.path.join(folder, "load.csv")
    with open(path, "w") as fh:
        # Made-up load file for the test: one good row, one bad time, one bad number.
        fh.write("utc_timestamp,DE_load,other\n2016-01-01T00:00:00Z,100.5,x\nnot a time,5,y\n2016-01-01T01:00:00Z,--,z\n")
    df = read_series_csv(spark, path, "utc_timestamp", {"DE_load": "load_mw"})
    rows = df.orderBy("ts").collect()
    assert [r.load_mw for r in rows] == [100.5, None]
    long = read_series_csv(spark, path, "utc_timestamp", ["DE_load"], series_column="series")
    assert set(long.columns) == {"ts", "series", "value"}
    renamed = select_series(df, {"ts": "hour_ts"})
    assert renamed.columns == ["hour_ts"]
    assert coerce_numeric(spark.createDataFrame([("1.5",), ("x",)], "v string"), ["v"]).collect()[1].v is None
