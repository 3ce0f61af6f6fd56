"""Download-folder dumps: folder readers and the line parser."""

from __future__ import annotations

import json
from pathlib import Path

from cadence.plans.dump_analysis import analyze_account_dumps
from cadence.sinks import stores
from cadence.sources import dumps

BIG = 2 ** 53 + 1


def _write(root: Path, folder: str, name: str, lines: list[str]) -> None:
    d = root / folder
    d.mkdir(parents=True, exist_ok=True)
    (d / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8")


def test_folder_readers(spark, tmp_path):
    # Made-up dump files: odd folder names, an empty timeline and a truncated line.
    root = tmp_path / "users"
    _write(root, "_under", "info.txt", ['{"id": 1, "screenName": "_under", "isVerified": false}'])
    _write(root, "007", "info.txt", ['{"id": 7, "screenName": "007"}'])
    _write(root, "_under", "timeline.txt",
           [f'{{"id": {BIG}, "createdAt": "Jan 5, 2020 3:04:05 PM", "user": {{"id": 1}}, "hashtagEntities": []}}',
            '{"id": 12, "createdAt": "Jan'])
    _write(root, "007", "timeline.txt", [])
    profiles = dumps.read_profiles(spark, str(root))
    assert sorted((r.account, r.id) for r in profiles.collect()) == [("007", 7), ("_under", 1)]
    timeline = dumps.read_timelines(spark, str(root)).collect()
    assert len(timeline) == 2
    good = [r for r in timeline if r._corrupt_record is None][0]
    assert (good.account, good.id, good.user.id) == ("_under", BIG, 1)
    bad = [r for r in timeline if r._corrupt_record is not None][0]
    assert bad.id is None and bad.account == "_under"


def test_line_parser(spark):
    # Made-up raw lines, including blank, truncated and non-object ones.
    rows = [("users/_a/timeline.txt", 1, f'{{"id": {BIG}, "text": "hi", "hashtagEntities": [{{"text": "x"}}]}}'),
            ("users/_a/timeline.txt", 2, "   "),
            ("users/_a/timeline.txt", 3, '{"id": 5, "text": "cut'),
            ("users/_a/timeline.txt", 4, "[1, 2]"),
            ("users/007/info.txt", 1, '{"id": 7, "screenName": "007"}'),
            ("users/007/favorites.txt", 1, '{"id": 9, "user": {"id": 3}}')]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    t = {r.line_no: r for r in dumps.parse_timeline_dumps(lines).collect()}
    assert set(t) == {1, 3, 4}
    assert (t[1].id, t[1].n_hashtags, t[1].corrupt) == (BIG, 1, False)
    assert t[3].corrupt and t[3].id is None and t[4].corrupt
    q = sorted((r.path, r.line_no) for r in dumps.quarantine_bad_dump_lines(lines).collect())
    assert q == [("users/_a/timeline.txt", 3), ("users/_a/timeline.txt", 4)]
    p = dumps.parse_profile_dumps(lines).collect()[0]
    assert (p.account, p.id, p.screenName) == ("007", 7, "007")
    f = dumps.parse_favorite_dumps(lines).collect()[0]
    assert (f.id, f.author_id) == (9, 3)


def test_only_json_syntax_makes_a_line_corrupt(spark):
    # Lines made up for the test: wrong types, a number too large, and broken objects.
    lines = ['{"id": 5, "retweetCount": "many"}', '{"id": 6, "retweetCount": 3000000000}', '{"id": 7}{"id": 8}',
             '{"id": 9} x}', '{"id": 10}, {"id": 11}', '{"id": 12', '[1]', ' {"id": 13, "text": "a } ] b"} ']
    df = spark.createDataFrame([("users/ann/timeline.txt", i, l) for i, l in enumerate(lines)],
                               "path string, line_no int, line string")
    got = {r.line_no: (r.id, r.corrupt) for r in dumps.parse_timeline_dumps(df).collect()}
    bad = (None, True)
    assert got == {0: (5, False), 1: (6, False), 2: bad, 3: bad, 4: bad, 5: bad, 6: bad, 7: (13, False)}
    assert {r.line_no for r in dumps.quarantine_bad_dump_lines(df).collect()} == {2, 3, 4, 5, 6}


def test_folder_names_and_field_types_are_read_as_the_line_parser_does(spark, tmp_path):
    # Made-up files: a folder name with a space, an accent and a percent sign, and a field of the wrong type.
    _write(tmp_path, "José B%41", "timeline.txt", ['{"id": 5, "retweetCount": "many", "text": "x"}', ""])
    _write(tmp_path, "a+b", "timeline.txt", ['{"id": 6}'])
    got = sorted((r.account, r.id, r.retweetCount, r._corrupt_record) for r in dumps.read_timelines(spark, str(tmp_path)).collect())
    assert got == [("José B%41", 5, None, None), ("a+b", 6, None, None)]
    assert dumps.read_favorites(spark, str(tmp_path)).count() == 0
    lines = dumps.split_path(dumps.read_dump_lines(spark, str(tmp_path)))
    assert sorted((r.account, r.kind, r.line_no) for r in lines.collect()) == [("José B%41", "timeline", 1), ("José B%41", "timeline", 2), ("a+b", "timeline", 1)]


def test_analysis_of_folders_and_of_their_export_agree(spark, tmp_path):
    # Made-up accounts: one posts by schedule, one is verified, one has a broken profile.
    root, target = tmp_path / "dumps", str(tmp_path / "stores")
    posts = [json.dumps({"id": i % 150, "createdAt": f"Jan {1 + i % 28}, 2024 3:04:05 PM", "text": f"t{i}"}) for i in range(200)]
    for name, info in (("Ann", '{"id": 1, "isVerified": false}'), ("_Vi", '{"id": 2, "isVerified": true}'), ("007", '{"id": 3')):
        _write(root, name, "info.txt", ["", info])
        _write(root, name, "timeline.txt", posts)

    def run(source: Path, name: str):
        found = analyze_account_dumps(spark, dumps.read_dump_lines(spark, str(source)), str(tmp_path / name), target)
        return {r.account: (r.id, r.status, r.n_posts, r.n_posts_stored, r.n_malformed) for r in found.collect()}

    first = run(root, "one")
    assert first == {"ann": (1, "scored", 200, 150, 0), "_vi": (2, "verified", None, 0, 0), "007": (None, "no_profile", None, 0, 1)}
    stored = {name: sorted(stores.read_store(spark, f"{target}/{name}").collect(), key=str) for name in ("profiles", "timelines", "favorites")}
    assert [len(rows) for rows in stored.values()] == [2, 150, 0] and all(r.created.endswith("T15:04:05+0000") for r in stored["timelines"])
    assert run(root, "two") == first
    exported = tmp_path / "exported"
    stores.write_account_dumps(stores.read_store(spark, f"{target}/timelines"), str(exported / "timeline"))
    _write(exported, "Ann", "info.txt", ['{"id": 1, "isVerified": false}'])
    assert run(exported, "three") == {"ann": (1, "scored", 150, 150, 0)}
    for name, rows in stored.items():
        assert sorted(stores.read_store(spark, f"{target}/{name}").collect(), key=str) == rows


def test_ingest_scans_the_lines_once(spark, tmp_path, monkeypatch):
    plans = []
    lines = spark.createDataFrame([("users/a/info.txt", 1, '{"id": 1}')], "path string, line_no int, line string")
    lines.write.parquet(str(tmp_path / "lines"))
    written = type(lines.write)
    monkeypatch.setattr(written, "parquet", lambda self, path: plans.append(str(self._df._jdf.queryExecution().executedPlan())))
    dumps.ingest_account_dumps(spark.read.parquet(str(tmp_path / "lines")), str(tmp_path / "out"))
    assert len(plans) == 1 and plans[0].count("FileScan parquet") == 1
