"""Daily weather files: CSV text with a metadata preamble, one file per delivery.

Each row of the input holds one whole file. The header is the first line
whose first cell, trimmed and lower-cased, is ``time`` or ``date``; lines
before it are metadata, one of which is ``station,<code>``. Header lookup
and station extraction run as array expressions on the file's lines, so
choosing the latest file per station works on one small row per file and
only the chosen files are exploded into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import require_columns

WEATHER_FILE_COLUMNS = ("file_id", "file_name", "delivered_at", "content")
TEMPERATURE_COLUMNS = ("temperature_2m_mean", "temperature_2m_min", "temperature_2m_max")
HEADER_TOKENS = ("time", "date")


def _first_cell(line: F.Column) -> F.Column:
    return F.lower(F.trim(F.substring_index(line, ",", 1)))


def file_headers(files: DataFrame) -> DataFrame:
    """One row per file: station code, 1-based header line (0 when absent) and header cells."""
    require_columns(files, WEATHER_FILE_COLUMNS, "weather files")
    lines = F.split(F.col("content"), "\r?\n")
    is_header = F.transform(lines, lambda l: _first_cell(l).isin(*HEADER_TOKENS))
    header_line = F.array_position(is_header, True)
    station_lines = F.filter(lines, lambda l: _first_cell(l) == "station")
    header_cells = F.transform(
        F.split(F.element_at(lines, F.greatest(header_line, F.lit(1)).cast("int")), ","),
        lambda c: F.lower(F.trim(F.regexp_replace(F.trim(c), r" \(°C\)$", ""))),
    )
    return files.select(
        "file_id",
        "file_name",
        "delivered_at",
        F.trim(F.try_element_at(F.split(F.try_element_at(station_lines, F.lit(1)), ","), F.lit(2))).alias("station_code"),
        header_line.cast("int").alias("header_line"),
        F.when(header_line > 0, header_cells).alias("header_cells"),
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Files without a header line."""
    return file_headers(files).where(F.col("header_line") == 0).select("file_id", "file_name")


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Typed daily temperatures per station from the latest header-bearing file.

    Per station the file with the latest ``delivered_at`` (ties: greatest
    ``file_id``) counts. Data lines whose first cell is not a YYYY-MM-DD date
    are dropped; cells that are not numbers become NULL. A date repeated
    within a file keeps its last line.
    """
    headers = file_headers(files).where(F.col("header_line") > 0)
    latest = Window.partitionBy("station_code").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    chosen = (
        headers.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("file_id", "station_code", "header_line", "header_cells")
    )
    content = files.select("file_id", "content").join(chosen, "file_id")
    lines = content.select(
        "file_id",
        "station_code",
        "header_line",
        "header_cells",
        F.posexplode(F.split(F.col("content"), "\r?\n")).alias("pos", "line"),
    ).where(F.col("pos") + 1 > F.col("header_line"))
    cells = F.split(F.col("line"), ",")
    date_text = F.trim(F.element_at(cells, 1))
    day = F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))

    def value(name: str) -> F.Column:
        idx = F.array_position(F.col("header_cells"), name).cast("int")
        cell = F.when(idx > 0, F.trim(F.try_element_at(cells, F.greatest(idx, F.lit(1)))))
        x = cell.try_cast("double")
        return F.when(~F.isnan(x), x)

    parsed = lines.select(
        "station_code",
        "file_id",
        "pos",
        day.alias("date"),
        *[value(c).alias(c) for c in TEMPERATURE_COLUMNS],
    ).where(F.col("date").isNotNull())
    last_line = parsed.groupBy("station_code", "date").agg(
        F.max_by(F.struct("file_id", *TEMPERATURE_COLUMNS), F.col("pos")).alias("_row")
    )
    return last_line.select(
        "station_code",
        "date",
        *[F.col(f"_row.{c}").alias(c) for c in TEMPERATURE_COLUMNS],
        F.col("_row.file_id").alias("file_id"),
    )


def weather_files_from_paths(spark, paths: str | list[str]) -> DataFrame:
    """Load raw weather CSV files from storage as the ``weather_files`` table (one row per file).

    Each file is read whole with the text source; its path gives ``file_name``,
    its modification time ``delivered_at``, and a hash of the path ``file_id``.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("value").alias("content"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
    )
    return files.select(F.xxhash64("file_name").alias("file_id"), "file_name", "delivered_at", "content")
