"""Reading dump time text (the formats the download dumps write, and bad text)."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.functions.timestamps import add_created

CASES = [
    ("Jan 5, 2020 3:04:05 AM", "2020-01-05T03:04:05+0000", "2020-01-05T03:04:05+0000"),
    ("Jan 5, 2020 3:04:05 PM", "2020-01-05T15:04:05+0000", "2020-01-05T15:04:05+0000"),
    ("Jan 05, 2020 03:04:05 PM", "2020-01-05T15:04:05+0000", "2020-01-05T15:04:05+0000"),
    ("Jan 5, 2020 12:30:00 AM", "2020-01-05T00:30:00+0000", "2020-01-05T12:30:00+0000"),
    ("Dec 31, 2019 12:30:00 PM", "2019-12-31T12:30:00+0000", "2020-01-01T00:30:00+0000"),
    ("Feb 29, 2020 11:59:59 PM", "2020-02-29T23:59:59+0000", "2020-02-29T23:59:59+0000"),
    ("Jan 5, 2020, 3:04:05 PM", "2020-01-05T15:04:05+0000", "2020-01-05T15:04:05+0000"),
    ("Jan 5, 2020, 3:04:05 PM", "2020-01-05T15:04:05+0000", "2020-01-05T15:04:05+0000"),
    ("Feb 30, 2020 1:00:00 AM", None, None),
    ("2020-01-05T15:04:05Z", None, None),
    ("junk", None, None),
    ("", None, None),
    (" ", None, None),
    ("null", None, None),
    (None, None, None),
]


def test_created_text(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CASES], "createdAt string")
    plain = [r.created for r in add_created(df).collect()]
    legacy = [r.created for r in add_created(df, legacy_noon_shift=True).collect()]
    assert plain == [p for _, p, _ in CASES]
    assert legacy == [q for _, _, q in CASES]


def test_no_python_in_the_parse(spark):
    df = spark.createDataFrame([("Jan 5, 2020 3:04:05 PM",)], "createdAt string")
    plan = add_created(df).select(F.col("created"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
