"""Reading archives of other writers, and page archives against hashes worked out in Python."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

from cadence.llm import warc


def _record(kind: str, block: bytes, content_type: str, **more: str) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{kind}>", "Content-Type": content_type, "Content-Length": str(len(block)), **more}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_records_of_other_writers():
    info, page = b"software: made up\r\n", b"<p>one\r\n\r\ntwo</p>" * 3
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"  # without a length of its own
    archive = (_record("warcinfo", info, "application/warc-fields") + _record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "application/http;msgtype=request")
               + _record("response", http + page, "application/http; msgtype=response") + _record("revisit", http, "application/http; msgtype=response")
               + _record("metadata", b"", "text/plain"))
    rows = {r["type"]: r for r in warc.read_chunks(io.BytesIO(archive))}
    assert (rows["response"]["data"], rows["response"]["payload_bytes"], rows["response"]["digest"]) == (page, len(page), _sha1(page))
    assert rows["warcinfo"]["data"] == info and rows["request"]["payload_bytes"] == 0 and rows["metadata"]["digest"] == _sha1(b"")
    assert rows["revisit"]["digest"] is None and rows["revisit"]["payload_bytes"] is None


def test_archived_pages_match_brute_force(spark, tmp_path):
    html = {4: "<p>é</p>", 2: None, 9: "<p>é</p>", 1: "", 7: "x" * 3_000_000, 8: "x" * 3_000_000, 5: "alone"}
    schema = "page_id long, url string, html string, sha1 string"  # an extra column that the archive uses as a name too
    frame = spark.createDataFrame([(i, None if i == 4 else f"http://a/{i}", t, "?") for i, t in html.items()], schema)
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {i: (t or "").encode() for i, t in html.items()}
    expected = set()
    for i, payload in payloads.items():
        first = min(j for j, other in payloads.items() if other == payload)
        expected.add((i, len(payload), _sha1(payload), "response" if i == first else "revisit", None if i == first else first))
    assert {tuple(r) for r in warc.archive_pages(spark, str(tmp_path)).collect()} == expected
    frame.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.archive_pages(spark, f"{tmp_path}/none").count() == 0
