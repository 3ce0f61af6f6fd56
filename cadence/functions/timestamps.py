"""Reading the post-time text of the download dumps.

Dumps write times like ``Jan 5, 2020 3:04:05 PM`` in UTC. Newer writers put a
comma after the year and a narrow no-break space (U+202F) before ``AM``/``PM``.
Anything else (ISO text, impossible dates, junk, NULL) reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dump time format: English month abbreviation, 1-2 digit day and hour,
# optional comma after the year, 12-hour clock with AM/PM marker.
POST_TIME_PATTERN = "MMM d, yyyy[,] h:mm:ss a"

# Stored text form of a time, e.g. 2020-01-05T15:04:05+0000.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssZ"

NARROW_NO_BREAK_SPACE = "\u202f"


def parse_post_time(text: Column | str) -> Column:
    """Timestamp of a dump time text, NULL when it does not read (never an error)."""
    col = F.col(text) if isinstance(text, str) else text
    cleaned = F.translate(col, NARROW_NO_BREAK_SPACE, " ")
    return F.try_to_timestamp(cleaned, F.lit(POST_TIME_PATTERN))


def iso_text(ts: Column) -> Column:
    """ISO text of a timestamp in the session zone (UTC gives ``+0000``)."""
    return F.date_format(ts, ISO_PATTERN)


def legacy_iso_text(ts: Column) -> Column:
    """ISO text with the old twelve-o'clock shift.

    Earlier stored records read the 12-hour clock as a 24-hour one and added
    12 hours on PM, so both twelve o'clock hours came out 12 hours late. Kept
    for comparing with, or continuing, such stores.
    """
    shifted = F.when(F.hour(ts) % 12 == 0, ts + F.expr("INTERVAL 12 HOURS")).otherwise(ts)
    return iso_text(shifted)


def normalize_timestamps(df: DataFrame, column: str = "createdAt") -> DataFrame:
    """Replace a time-text column by its timestamp; other columns unchanged."""
    return df.withColumn(column, parse_post_time(column))


def add_created(df: DataFrame, legacy_noon_shift: bool = False, source: str = "createdAt") -> DataFrame:
    """Add the ISO text ``created`` of the time in ``source``, keeping the text itself."""
    ts = parse_post_time(source)
    text = legacy_iso_text(ts) if legacy_noon_shift else iso_text(ts)
    return df.withColumn("created", text)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(ts)


# --- DuckDB forms of the same rules, used to state expected results in SQL ---

# Text accepted by POST_TIME_PATTERN (after mapping U+202F to a space).
_DUCKDB_SHAPE = "[A-Za-z]{3} [0-9]{1,2}, [0-9]{4},? [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]"


def duckdb_post_time(col: str) -> str:
    """DuckDB expression reading a dump time text exactly as ``parse_post_time`` does."""
    c = f"replace({col}, chr(8239), ' ')"
    return (f"(CASE WHEN regexp_full_match({c}, '{_DUCKDB_SHAPE}') "
            f"THEN try_strptime({c}, ['%b %d, %Y %I:%M:%S %p', '%b %d, %Y, %I:%M:%S %p']) END)")


def duckdb_iso(ts: str) -> str:
    """DuckDB form of ``iso_text`` for a UTC timestamp."""
    return f"strftime({ts}, '%Y-%m-%dT%H:%M:%S+0000')"


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT id, account, {duckdb_post_time('createdAt')} AS createdAt, timezone('UTC', fetched_at) AS fetched_at
FROM posts
"""

ADD_CREATED_SQL = f"""
SELECT id, account, createdAt, {duckdb_iso(duckdb_post_time('createdAt'))} AS created FROM posts
"""

ADD_CREATED_LEGACY_SQL = f"""
WITH t AS (SELECT id, account, createdAt, {duckdb_post_time('createdAt')} AS ts FROM posts)
SELECT id, account, createdAt,
       {duckdb_iso("CASE WHEN hour(ts) % 12 = 0 THEN ts + INTERVAL 12 HOUR ELSE ts END")} AS created
FROM t
"""
