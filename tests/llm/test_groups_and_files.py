"""Near-duplicates, page text, web archives and vector search against brute force."""

from __future__ import annotations

import random
import time

import duckdb
import numpy as np

from cadence.llm import html_text, near_duplicates, vector_search, warc
from cadence.llm.shingles import shingle_set, similar, superminhash
from cadence.session import fresh_folder


def test_signature_agreement_estimates_similarity():
    a = np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, two = superminhash([a[:900], a[100:]], 512)
    assert abs((one == two).mean() - 0.8) < 0.07


def _components(docs, percent=75):
    sets = {i: shingle_set(t) for i, t in docs}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and similar(sets[i], sets[j], percent):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


def test_groups_of_drifting_copies_match_brute_force(spark):
    """Copies that drift apart are linked in chains, so the least id is often not similar to all."""
    rng = random.Random(1)
    rows = []
    for base in range(6):
        words = [f"w{rng.randrange(900)}" for _ in range(120)]
        for _ in range(30):
            words[rng.randrange(120)] = f"x{rng.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + k, t) for k, t in enumerate(["", None, "two words", "Two  words", " ", rows[0][1].upper()])]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_many_short_texts_are_compared_in_bounded_blocks(spark):
    n = 5000
    members = spark.range(1, n + 1).selectExpr("7L as key", "id", "0L as pivot", "12L as n_shingles")
    tasks, of_id = {}, {}
    for r in near_duplicates.comparison_blocks(members, spark.range(1, n + 1).selectExpr("id", "id as component")).collect():
        tasks.setdefault((r.one, r.two), set()).add(r.id)
        of_id.setdefault(r.id, set()).add((r.one, r.two))
    assert max(map(len, tasks.values())) <= 2.2 * near_duplicates.BLOCK_ROWS
    assert len(of_id) == n and all(of_id[1] & of_id[i] and of_id[i] & of_id[n + 1 - i] for i in of_id)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(near_duplicates.drop_near_duplicates(docs).collect(), key=str) == sorted([rows[0], rows[1], rows[2], rows[4]], key=str)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def _page(i: int) -> str:
    """A made-up page: constant menu and side box without telling names, an article that varies."""
    body = "".join(f"<p>Story {i} part {k} &amp; more<br>text" for k in range(1 + i % 7))
    return (f"<html><head><title>t</title></head><body><div id=x1><ul><li>Start<li>Topics</ul></div>"
            f"<div class='k'><h1>Head {i}</h1>{body}<div class=comments>nice</div></div><div id=x2>Call us</div>"
            "<script>var a='</p>'</script></body></html>")


def test_style_tree_finds_the_article_without_named_parts(spark):
    rows = [(i, f"http://h{i % 2}.example/{i}", _page(i)) for i in range(160)] + [(900, None, None), (901, "x", "<p>a < b")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(160):
        assert got[i] == "\n".join([f"Head {i}"] + [f"Story {i} part {k} & more text" for k in range(1 + i % 7)])
    assert got[900] == "" and got[901] == "a < b"


def _texts(spark, pages: list[str], host: str = "a") -> list[str]:
    """Main texts of made-up pages of one host, in order."""
    rows = [(i, f"http://{host}.example/{i}", f"<html><body>{p}</body></html>") for i, p in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_heading_and_lead_stay_beside_an_inner_section(spark):
    pages = [f"<div id=x1>Start</div><article><h1>Head {i}</h1><p>Lead {i}</p><div class=body>" + f"<p>Story {i}</p>" * (1 + i % 7)
             + "</div><div class=x2>Read on</div></article>" for i in range(60)]
    assert _texts(spark, pages) == ["\n".join([f"Head {i}", f"Lead {i}"] + [f"Story {i}"] * (1 + i % 7)) for i in range(60)]


def test_names_of_whole_pages_hide_nothing(spark):
    wraps = ["<main class='no-comments'>{}</main>", "<article class='social-policy'>{}</article>", "<div class='has-sidebar'>{}</div>",
             "<div class=widget>{}</div>", "<form id=f>{}</form>"]
    for k, wrap in enumerate(wraps):
        pages = [wrap.format(f"<h1>Head {i}</h1><p>Story {i}</p>") + "<div class=ad>Buy</div>" for i in range(4)]
        assert _texts(spark, pages, f"h{k}") == [f"Head {i}\nStory {i}" for i in range(4)]
    assert html_text.main_text("<body class='has-sidebar'><p>Story</p><div class=sidebar>Topics</div>") == "Story"


def test_a_page_with_two_articles_changes_no_other(spark):
    pages = [f"<div id=x1>Start</div><article><p>Story {i}</p></article><div id=x2>Call us</div>" for i in range(60)]
    pages[7] += "<article><p>Teaser</p></article>"
    assert _texts(spark, pages) == [f"Story {i}" + "\nTeaser" * (i == 7) for i in range(60)]


def test_hosts_with_few_pages_have_trees_of_their_own(spark):
    pages = [f"<div id=x1>Start</div><div id=x3><p>Story {i}</p></div><div id=x2>Call us</div>" for i in range(3)]
    assert _texts(spark, pages) == ["Story 0", "Story 1", "Story 2"]
    assert _texts(spark, pages[:2]) == ["Story 0", "Story 1"]


def test_deeply_nested_side_boxes_are_told_apart(spark):
    pages = ["<div>" * 20 + f"<div id=x1>Start</div><div id=x3><p>Story {i}</p></div>" + "</div>" * 20 for i in range(60)]
    assert _texts(spark, pages) == [f"Story {i}" for i in range(60)]


def test_a_single_page_keeps_an_article_in_a_misnamed_box(spark):
    assert _texts(spark, ["<div class=widget><h1>Head</h1><p>" + "Story " * 30 + "</p></div><p>Buy</p>"])[0].startswith("Head\nStory Story")


def test_quotes_inside_a_value_swallow_nothing():
    page = "<article><p>One <a title=don't>two</a></p><p>It's <a href='x>y' title=\"a>b\">three</a></p></article>"
    assert html_text.main_text(page) == "One two\nIt's three"


def test_long_broken_pages_take_no_time():
    for piece in ("<a ", "<!x", "<script ", "<a b='", "< ", "<p", " ", "</", "<div>"):
        started = time.perf_counter()
        html_text.main_text("<p>Story</p>" + piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - started < 5, piece


def test_page_columns_may_have_any_name(spark):
    pages = spark.createDataFrame([(1, "http://a/1", "<p>Story", 5, "x")], "page_id long, url string, html string, repeated int, trusted string")
    found = html_text.extract_text(pages)
    assert [(r.text, r.repeated, r.trusted) for r in found.collect()] == [("Story", 5, "x")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_archives_round_trip_in_chunks(spark):
    big = b"\r\n\r\nWARC/1.1\r\n" + bytes(range(256)) * 4000
    rows = [(5, "http://a/1", big), (3, None, b""), (9, "http://a/2", big), (4, "u\r\nX: y", b"z"), (7, "v", b"")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    folder = fresh_folder(spark, "test-warc")
    manifest = warc.write_archives(warc.mark_revisits(pages), folder)
    found: dict[str, bytes] = {}
    kinds = {}
    for r in sorted(warc.read_archives(manifest, folder).collect(), key=lambda r: (r.record_id, r.chunk)):
        assert len(r.data) <= warc.CHUNK_BYTES
        found[r.record_id] = found.get(r.record_id, b"") + bytes(r.data)
        kinds[r.record_id] = (r.type, r.refers_to)
    assert found["<urn:page:5>"] == big and found["<urn:page:4>"] == b"z"
    assert kinds["<urn:page:9>"] == ("revisit", "<urn:page:5>") and kinds["<urn:page:7>"] == ("revisit", "<urn:page:3>")


def test_nearest_vectors_match_sql(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(400)]
    rows += [(i, rows[50][1]) for i in range(400, 430)] + [(500, None), (550, [1.0, None]), (600, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {tuple(r) for r in vector_search.nearest_vectors(spark, str(tmp_path)).collect()}
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW embeddings AS SELECT * FROM '{tmp_path}/embeddings.parquet/*.parquet'")
        assert got == set(db.sql(vector_search.NEAREST_VECTORS_SQL).fetchall())
    frame.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_search.nearest_vectors(spark, f"{tmp_path}/none").count() == 0
