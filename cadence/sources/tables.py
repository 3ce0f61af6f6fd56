"""Readers for the job's input tables.

Each table is one Parquet dataset named after it under a root folder
(``<root>/<name>.parquet``). Parquet gives column pruning and filter pushdown,
so readers never select columns themselves: the operators' projections reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WATCHLIST = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("screen_name", T.StringType()), T.StructField("created", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("channel", T.StringType())])
#: Formats without types, and the options that read them without loss. In CSV an unquoted
#: empty value is read as ``nullValue``, which must differ from every text, the empty one too.
TEXT_FORMATS = {"csv": {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\0", "emptyValue": "",
                        "mode": "FAILFAST"},
                "json": {"mode": "FAILFAST"}}

TABLES = ("watchlist", "profiles", "posts", "likes", "follows", "dump_lines", "bot_reviews", "sweep_posts", "sweep_likes")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table as a batch DataFrame."""
    return spark.read.parquet(table_path(root, name))


def scan_watchlist(spark: SparkSession, source: str | None = None, format: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Analysis requests from any source Spark can load, always with the columns of ``WATCHLIST``.

    Parquet by default; a search-index or JDBC source works by its format name
    and options when its connector is on the classpath, without a ``source`` if
    the options name it. Text formats are read as text and converted here, so ids stay exact
    and times keep their microseconds. CSV has a header line; quoted values may hold line
    breaks and quotes (doubled), and an unquoted empty value is NULL. ``options`` override that.
    Columns that the source lacks are NULL, but it must name the accounts.
    """
    options = TEXT_FORMATS.get(format, {}) | (options or {})
    reader = spark.read.format(format).options(**options)
    named = format != "csv" or options["header"] == "true"
    if format == "json" or not named:
        reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in WATCHLIST.fields]))
    rows = reader.load(source)
    missing = {f.name for f in WATCHLIST.fields} - set(rows.columns) - {"screen_name"}
    return rows.select(*[(F.lit(None) if f.name in missing else F.col(f.name)).cast(f.dataType).alias(f.name) for f in WATCHLIST.fields])


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table as a stream: files added under its folder arrive as micro-batches."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob makes the source list the files the table path names, whether it
    # is one file or a folder of part files that keeps growing.
    return reader.parquet(path + "*")
