"""Download-folder dumps: ``users/<folder>/{info,timeline,favorites}.txt``, one JSON object per line.

Two ways in:

- ``read_dump_lines`` reads the folders themselves as raw lines, and ``read_profiles`` /
  ``read_timelines`` / ``read_favorites`` as typed rows (a glob over all folders at once);
- ``parse_dump_lines`` and ``ingest_account_dumps`` parse a table of raw lines
  ``(path, line_no, line)``.

Folders written by the export, ``<kind>/account=<name>/part-*.json``, are read alike.

Both use declared schemas that hold every field of the dumps, nested ones
included, so ids stay exact 64-bit integers (never a double) and no job is
spent inferring a schema. A line that is not one complete JSON object is
marked corrupt and set aside; blank lines and empty files give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER = T.StructType([T.StructField("id", T.LongType()), T.StructField("screenName", T.StringType())])
HASHTAG = T.StructType([T.StructField("text", T.StringType()), T.StructField("start", T.IntegerType()),
                        T.StructField("end", T.IntegerType())])

PROFILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screenName", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("isVerified", T.BooleanType()),
    T.StructField("isProtected", T.BooleanType()),
    T.StructField("followersCount", T.IntegerType()),
    T.StructField("friendsCount", T.IntegerType()),
    T.StructField("statusesCount", T.IntegerType()),
    T.StructField("favouritesCount", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("createdAt", T.StringType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweetCount", T.IntegerType()),
    T.StructField("favoriteCount", T.IntegerType()),
    T.StructField("inReplyToStatusId", T.LongType()),
    T.StructField("user", USER),
    T.StructField("hashtagEntities", T.ArrayType(HASHTAG)),
])

# A liked post carries the fields of a post.
FAVORITE_SCHEMA = POST_SCHEMA

KINDS = {"info": PROFILE_SCHEMA, "timeline": POST_SCHEMA, "favorites": FAVORITE_SCHEMA}
CORRUPT = "_corrupt_record"
PATH_PATTERN = r"^(?:.*/)?users/([^/]+)/(info|timeline|favorites)\.txt$"
EXPORT_PATTERN = r"^(?:.*/)?(info|timeline|favorites)/account=([^/]+)/[^/]+$"

#: Tables that an ingest writes, by kind of file; malformed and blank lines have their own.
TABLES = {"info": "profiles", "timeline": "timelines", "favorites": "favorites"}
QUARANTINE, BLANK = "quarantine", "blank"
#: Every field of any kind of record, so that a line is parsed once whatever it holds.
RECORD_SCHEMA = T.StructType(PROFILE_SCHEMA.fields + [f for f in POST_SCHEMA.fields if f.name not in PROFILE_SCHEMA.names])


def _is_blank(line) -> F.Column:
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def is_object(line: F.Column) -> F.Column:
    """Whether a line is one complete JSON object, whatever its fields hold.

    The line is read as the first element of an array that a marker closes, so
    cut objects, several objects and trailing text all give something else.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), line, F.lit(',"end of line"]')), "array<string>", strict)
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)) == "end of line") & line.rlike(r"^\s*\{")
    return F.coalesce(whole, F.lit(False))


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse ``line`` with ``schema``: adds ``j`` (the struct) and ``corrupt``; drops blank lines.

    A field whose value doesn't fit its type is NULL and leaves the others alone.
    """
    return (lines.filter(~_is_blank(F.col("line"))).withColumn("j", F.from_json("line", schema))
            .withColumn("corrupt", ~is_object(F.col("line"))))


def _decoded(name: F.Column) -> F.Column:
    """A folder name without its ``%XX`` escapes; what isn't one stays."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def split_path(lines: DataFrame) -> DataFrame:
    """Add ``account`` (the folder name, unchanged) and ``kind`` from ``path``."""
    exported = F.regexp_extract("path", EXPORT_PATTERN, 1)
    return (lines.withColumn("account", F.when(exported != "", _decoded(F.regexp_extract("path", EXPORT_PATTERN, 2)))
                             .otherwise(F.regexp_extract("path", PATH_PATTERN, 1)))
            .withColumn("kind", F.when(exported != "", exported).otherwise(F.regexp_extract("path", PATH_PATTERN, 2))))


def parse_dump_lines(dump_lines: DataFrame, kind: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed rows of one kind of file: ``account``, ``line_no``, every field, ``corrupt``.

    Fields of a corrupt line are NULL.
    """
    schema = schema or KINDS[kind]
    lines = split_path(dump_lines).filter(F.col("kind") == kind)
    p = parse_lines(lines, schema)
    fields = [F.when(~F.col("corrupt"), F.col(f"j.{f.name}")).alias(f.name) for f in schema.fields]
    return p.select("account", "line_no", *fields, "corrupt")


def parse_profile_dumps(dump_lines: DataFrame) -> DataFrame:
    p = parse_dump_lines(dump_lines, "info")
    return p.select("account", "line_no", "id", "screenName", "isVerified", "createdAt", "corrupt")


def parse_timeline_dumps(dump_lines: DataFrame) -> DataFrame:
    p = parse_dump_lines(dump_lines, "timeline")
    return p.select("account", "line_no", "id", "createdAt", "text", F.col("user.id").alias("user_id"),
                    F.size("hashtagEntities").alias("n_hashtags"), "corrupt") \
        .withColumn("n_hashtags", F.when(F.col("n_hashtags") >= 0, F.col("n_hashtags")))


def parse_favorite_dumps(dump_lines: DataFrame) -> DataFrame:
    p = parse_dump_lines(dump_lines, "favorites")
    return p.select("account", "line_no", "id", "createdAt", F.col("user.id").alias("author_id"), "corrupt")


def quarantine_bad_dump_lines(dump_lines: DataFrame) -> DataFrame:
    """Every non-blank line that is not one complete JSON object, with its path and number.
    """
    bad = ~_is_blank(F.col("line")) & ~is_object(F.col("line"))
    return dump_lines.filter(bad).select("path", "line_no", "line")


def ingest_account_dumps(dump_lines: DataFrame, target: str) -> None:
    """Write typed ``profiles``, ``timelines`` and ``favorites`` and a ``quarantine`` under ``target``, from one scan.

    Typed tables hold the well-formed lines only, with every field and the ``account``
    folder name; malformed lines go to the quarantine with their path, line number and
    text, never to the typed tables. Each line is parsed once and written to the
    partition of its table. Blank lines leave only their account's name.
    """
    lines = split_path(dump_lines.select("path", "line_no", "line"))
    blank = _is_blank(F.col("line"))
    state = lines.withColumn("_state", F.when(blank, BLANK).when(~is_object(F.col("line")), QUARANTINE))
    table = F.coalesce("_state", *[F.when(F.col("kind") == kind, name) for kind, name in TABLES.items()])
    valid = F.col("_state").isNull()
    parsed = (state.withColumn("_j", F.when(valid, F.from_json("line", RECORD_SCHEMA))).withColumn("table", table)
              .select("account", "kind", "path", "line_no", F.when(F.col("_state") == QUARANTINE, F.col("line")).alias("line"),
                      *[F.col(f"_j.{f.name}").alias(f.name) for f in RECORD_SCHEMA.fields], "table"))
    parsed.where("table is not null").write.partitionBy("table").parquet(target)


def ingested_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """One of the tables that an ingest wrote; empty if no line belonged to it."""
    whole = T.StructType([T.StructField("account", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("path", T.StringType()),
                          T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()), *RECORD_SCHEMA.fields,
                          T.StructField("table", T.StringType())])
    fields = {v: KINDS[k].names for k, v in TABLES.items()}.get(table, ["line"])
    return spark.read.schema(whole).parquet(target).where(F.col("table") == table).select("account", "kind", "path", "line_no", *fields)


def ingested_records(spark: SparkSession, target: str) -> DataFrame:
    """What an ingest wrote, one row per non-blank line: ``(account, kind, line_no, id, createdAt, corrupt)``."""
    records = [ingested_table(spark, target, t).select("account", "kind", "line_no", "id", "createdAt", F.lit(False).alias("corrupt"))
               for t in TABLES.values()]
    bad = ingested_table(spark, target, QUARANTINE).where("kind != ''").select(
        "account", "kind", "line_no", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("createdAt"), F.lit(True).alias("corrupt"))
    return records[0].union(records[1]).union(records[2]).union(bad)


def _folder_lines(spark: SparkSession, root: str, *kinds: str) -> DataFrame:
    """``line`` of every file of some kinds under ``root``, with its path; none if there is no such file."""
    pattern = f"{root.rstrip('/')}/{{{','.join(f'*/{k}.txt,{k}/account=*/*' for k in kinds)}}}"
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path):
        return spark.createDataFrame([], "line string, path string, _block bigint")
    return spark.read.text(pattern).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                                           F.col("_metadata.file_block_start").alias("_block"))


def read_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines ``(path, line_no, line)`` of the download folders under ``root``, to be parsed or analyzed.

    Lines are numbered within the blocks that Spark reads a file in, whose size is bounded,
    and each block goes on from the count of those before it.
    """
    lines = _folder_lines(spark, root, *TABLES).withColumn("_at", F.monotonically_increasing_id())
    blocks = lines.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.row_number().over(Window.partitionBy("path", "_block").orderBy("_at"))
    # Folders may lie anywhere; the parser knows their files as users/<account>/<kind>.txt.
    known = F.regexp_replace("path", r"^.*/([^/]+)/(info|timeline|favorites)\.txt$", "users/$1/$2.txt")
    path = F.when(F.col("path").endswith(".txt"), _decoded(known)).otherwise(_decoded(F.col("path")))
    return lines.join(blocks, ["path", "_block"]).select(path.alias("path"), number.cast("int").alias("line_no"), "line")


def _read_folder_files(spark: SparkSession, root: str, kind: str, schema: T.StructType) -> DataFrame:
    lines = _folder_lines(spark, root, kind)
    name = F.regexp_extract("path", r"/(?:account=)?([^/]+)/[^/]+$", 1)
    return (parse_lines(lines, schema)
            .select(*[F.when(~F.col("corrupt"), F.col(f"j.{f.name}")).alias(f.name) for f in schema.fields],
                    F.when(F.col("corrupt"), F.col("line")).alias(CORRUPT), _decoded(name).alias("account")))


def read_profiles(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every folder's ``info.txt`` under ``root``, with ``account`` = folder name."""
    return _read_folder_files(spark, root, "info", schema or PROFILE_SCHEMA)


def read_timelines(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every folder's ``timeline.txt`` under ``root``; malformed lines keep ``_corrupt_record``."""
    return _read_folder_files(spark, root, "timeline", schema or POST_SCHEMA)


def read_favorites(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every folder's ``favorites.txt`` under ``root``, ``account`` being the liker's folder."""
    return _read_folder_files(spark, root, "favorites", schema or FAVORITE_SCHEMA)


# --- expected results in DuckDB SQL ---

DUCKDB_LINES_CTE = r"""d AS (
  SELECT path, line_no, line, regexp_extract(path, '^(?:.*/)?users/([^/]+)/(info|timeline|favorites)\.txt$', 1) AS account,
         regexp_extract(path, '^(?:.*/)?users/([^/]+)/(info|timeline|favorites)\.txt$', 2) AS kind,
         NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND rtrim(line) LIKE '%}' ELSE false END)
           AS corrupt
  FROM dump_lines WHERE NOT regexp_full_match(line, '\s*'))"""


def _field(path: str, sql_type: str) -> str:
    return f"CASE WHEN NOT corrupt THEN CAST(json_extract_string(line, '{path}') AS {sql_type}) END"


PARSE_PROFILE_DUMPS_SQL = f"""
WITH {DUCKDB_LINES_CTE}
SELECT account, line_no, {_field('$.id', 'BIGINT')} AS id, {_field('$.screenName', 'VARCHAR')} AS screenName,
       {_field('$.isVerified', 'BOOLEAN')} AS isVerified, {_field('$.createdAt', 'VARCHAR')} AS createdAt, corrupt
FROM d WHERE kind = 'info'
"""

PARSE_TIMELINE_DUMPS_SQL = f"""
WITH {DUCKDB_LINES_CTE}
SELECT account, line_no, {_field('$.id', 'BIGINT')} AS id, {_field('$.createdAt', 'VARCHAR')} AS createdAt,
       {_field('$.text', 'VARCHAR')} AS text, {_field('$.user.id', 'BIGINT')} AS user_id,
       CASE WHEN NOT corrupt THEN CAST(json_array_length(line, '$.hashtagEntities') AS INTEGER) END AS n_hashtags,
       corrupt
FROM d WHERE kind = 'timeline'
"""

PARSE_FAVORITE_DUMPS_SQL = f"""
WITH {DUCKDB_LINES_CTE}
SELECT account, line_no, {_field('$.id', 'BIGINT')} AS id, {_field('$.createdAt', 'VARCHAR')} AS createdAt,
       {_field('$.user.id', 'BIGINT')} AS author_id, corrupt
FROM d WHERE kind = 'favorites'
"""

QUARANTINE_BAD_DUMP_LINES_SQL = f"WITH {DUCKDB_LINES_CTE} SELECT path, line_no, line FROM d WHERE corrupt"

INGEST_ACCOUNT_DUMPS_SQL = f"""
WITH {DUCKDB_LINES_CTE}
SELECT account, kind, line_no, {_field('$.id', 'BIGINT')} AS id, {_field('$.createdAt', 'VARCHAR')} AS createdAt,
       corrupt
FROM d WHERE kind <> ''
"""
