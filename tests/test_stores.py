"""Upserts, reruns, the score report and per-account exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.sinks import records, stores


def _text_rows(spark, rows):
    return spark.createDataFrame(rows, "account string, id bigint, text string, o int")


def test_upsert_cases(spark):
    stored = _text_rows(spark, [("ann", 1, "old", 0), ("ann", 2, "keep", 0), ("ann", 3, "gone", 0)])
    incoming = _text_rows(spark, [("ann", 1, "new", 0), ("ann", 3, None, 0), ("ann", 4, "a", 1), ("ann", 4, "b", 2),
                                  ("bo", 1, "other", 0), (None, 9, "no key", 0)])
    merged = stores.upsert_by_key(stored, incoming, ["account", "id"], ["o"])
    got = {(r.account, r.id): r.text for r in merged.collect()}
    assert got == {("ann", 1): "new", ("ann", 2): "keep", ("ann", 3): None, ("ann", 4): "b", ("bo", 1): "other"}


def test_store_rerun_adds_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = _text_rows(spark, [("ann", 1, "x", 0), ("ann", 1, "y", 1), ("bo", 2, "z", 0)])
    assert stores.upsert_store(spark, root, rows, ["account", "id"], ["o"]) == stores.Upsert(1, 2, 2, 2)
    first = sorted(stores.read_store(spark, root).collect())
    assert stores.upsert_store(spark, root, rows, ["account", "id"], ["o"]) == stores.Upsert(2, 2, 0, 2)
    assert sorted(stores.read_store(spark, root).collect()) == first
    assert stores.upsert_store(spark, root, rows.limit(0), ["account", "id"], ["o"]) == stores.Upsert(2, 0, 0, 2)


def _files(root: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(root) for f in files}


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / "store")
    stores.upsert_store(spark, root, _text_rows(spark, [(f"a{i}", i, "x", 0) for i in range(300)]), ["account", "id"], ["o"])
    before, files = stores.read_manifest(spark, root), _files(root)
    done = stores.upsert_store(spark, root, _text_rows(spark, [("a7", 7, "new", 1), ("a7", 8, "more", 0)]), ["account", "id"], ["o"])
    after = stores.read_manifest(spark, root)
    assert done == stores.Upsert(2, 2, 1, 301)
    assert len(before.folders) > 10 and sum(after.folders[b] != f for b, f in before.folders.items()) == 1
    assert {path: _files(root)[path] for path in files} == files
    got = {(r.account, r.id): r.text for r in stores.read_store(spark, root).collect()}
    assert len(got) == 301 and got[("a7", 7)] == "new" and got[("a8", 8)] == "x"


def test_records_stored_before_are_not_written_again(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = _text_rows(spark, [(f"a{i}", i, "x", 0) for i in range(300)])

    def upsert(more):
        done = stores.upsert_store(spark, root, more, ["account", "id"], ["o"])
        newest = {folder for layers in stores.read_manifest(spark, root).folders.values() for folder, _ in layers[-1:]}
        return done, sum(spark.read.parquet(f"{root}/{f}").count() for f in newest - seen), seen.update(newest)

    seen = set()
    assert upsert(rows)[:2] == (stores.Upsert(1, 300, 300, 300), 300)
    # All of them again, with 20 new ones: only these are written.
    more = rows.union(_text_rows(spark, [(f"b{i}", i, "y", 0) for i in range(20)]))
    assert upsert(more)[:2] == (stores.Upsert(2, 320, 20, 320), 20)
    # A value that moves to another column is a change; an older record is none.
    wide = spark.createDataFrame([("c", 1, "v", None, 1)], "account string, id bigint, text string, lang string, o int")
    upsert(wide)
    upsert(wide.select("account", "id", F.lit(None).cast("string").alias("text"), F.col("text").alias("lang"), "o"))
    upsert(wide.withColumn("o", F.lit(0)))
    got = {(r.account, r.id): (r.text, r.lang) for r in stores.read_store(spark, root).collect()}
    assert len(got) == 321 and got["c", 1] == (None, "v") and got["a7", 7] == ("x", None) and got["b7", 7] == ("y", None)


def test_broken_off_upsert_loses_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    stores.upsert_store(spark, root, _text_rows(spark, [("ann", i, "x", 0) for i in range(100)]), ["account", "id"], ["o"])

    def broken(*_):
        raise OSError("the run ends here")

    with monkeypatch.context() as patched:
        patched.setattr(stores, "_commit", broken)  # rows are written, the manifest is not
        with pytest.raises(OSError):
            stores.upsert_store(spark, root, _text_rows(spark, [("ann", 1, "new", 1)]), ["account", "id"], ["o"])
    with open(f"{root}/manifest/draft-x", "w") as f:  # as a crash while the manifest is written leaves it
        f.write("{")
    assert [r.text for r in stores.read_store(spark, root).collect()] == ["x"] * 100
    assert stores.upsert_store(spark, root, _text_rows(spark, [("bo", 1, "y", 0)]), ["account", "id"], ["o"]) == stores.Upsert(2, 1, 1, 101)


def test_new_columns_are_null_in_older_buckets(spark, tmp_path):
    root = str(tmp_path / "store")
    stores.upsert_store(spark, root, _text_rows(spark, [(f"a{i}", i, "x", 0) for i in range(50)]), ["account", "id"], ["o"])
    stores.upsert_store(spark, root, _text_rows(spark, [("a1", 1, "y", 1)]).withColumn("lang", F.lit("en")), ["account", "id"], ["o"])
    stores.upsert_store(spark, root, _text_rows(spark, [("a2", 2, "z", 1)]), ["account", "id"], ["o"])
    got = {r.id: (r.text, r.lang) for r in stores.read_store(spark, root).collect()}
    assert len(got) == 50 and (got[1], got[2], got[3]) == (("y", "en"), ("z", None), ("x", None))


def test_score_report_keeps_other_runs_of_the_date(spark, tmp_path):
    target, day = str(tmp_path / "report"), dt.date(2024, 6, 1)

    def publish(as_of, *rows):
        df = spark.createDataFrame([(day, as_of, *r) for r in rows], "run_date date, as_of string, account string, score double")
        stores.publish_score_report(df, target, [as_of])
        return sorted((r.account, r.score) for r in stores.read_score_report(spark, target).collect())

    assert publish("noon", ("a", 0.1), ("b", 0.2)) == [("a", 0.1), ("b", 0.2)]
    assert publish("midnight", ("a", 0.5), ("c", 0.3)) == [("a", 0.5), ("b", 0.2), ("c", 0.3)]
    assert publish("midnight", ("c", 0.4)) == [("b", 0.2), ("c", 0.4)]
    assert publish("midnight") == [("b", 0.2)]
    assert publish("noon") == []


def test_export_round_trip(spark, tmp_path):
    # Made-up stored timeline rows with awkward account names, a huge id and Unicode text.
    big = 2 ** 53 + 1
    rows = [("_under", big, "Jan 5, 2020 3:04:05 PM", "héllo 👋 #tag"), ("007", 2, None, "plain"),
            ("ann", 3, "Jan 6, 2020 3:04:05 PM", "x")]
    df = spark.createDataFrame(rows, "account string, id bigint, createdAt string, text string")
    root = str(tmp_path / "export")
    back = records.export_account_dumps(spark, df, root)
    assert sorted(back.select("account", "id", "createdAt", "text").collect()) == sorted(
        spark.createDataFrame(rows, "account string, id bigint, createdAt string, text string").collect())
    assert sorted(os.listdir(root))[-3:] == ["account=007", "account=_under", "account=ann"]
    # Re-exporting one account replaces only its folder.
    stores.write_account_dumps(spark.createDataFrame([("ann", 4, None, "new")], df.schema), root)
    again = stores.read_account_dumps(spark, root, records.export_schema(df))
    assert sorted((r.account, r.id) for r in again.collect()) == [("007", 2), ("_under", big), ("ann", 4)]


def test_export_is_listed_by_few_tasks(spark, tmp_path):
    df = _text_rows(spark, [(f"a{i}", i, "x", 0) for i in range(300)])
    root, sc = str(tmp_path / "export"), spark.sparkContext
    stores.write_account_dumps(df, root)
    usual = spark.conf.get(stores.LISTING_TASKS)
    sc.setJobGroup("listing", "list the export")
    back = stores.read_account_dumps(spark, root, records.export_schema(df))
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("listing")]
    sc.setLocalProperty("spark.jobGroup.id", None)
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= 4 * sc.defaultParallelism < 300
    assert spark.conf.get(stores.LISTING_TASKS) == usual
    assert back.count() == 300


def test_export_schema_keeps_account_text():
    s = T.StructType([T.StructField("account", T.StringType()), T.StructField("id", T.LongType())])

    class Fake:
        schema = s

    assert records.export_schema(Fake()).fields[-1] == T.StructField("account", T.StringType())


def test_store_keeps_null_fields_of_newest(spark, tmp_path):
    root = str(tmp_path / "p")
    rows = spark.createDataFrame([(1, "a", "first", 1), (1, "a", None, 2)], "id bigint, account string, text string, o int")
    stores.upsert_store(spark, root, rows, ["id"], ["o"])
    assert stores.read_store(spark, root).select(F.col("text")).collect()[0][0] is None
