"""Word rules, mixing, URL rules, tokens, toxicity and language on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import time

import pytest
from pyspark.sql import functions as F

from cadence.llm import bpe, language, mixing, quality, toxicity, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, _n int"
PROSE = "The river ran past the old mill, and nobody had seen the miller since spring. "
ODD = [None, "", " \t\n", "a", "Wort", "x\x0by z", "über die Brücke 🙂", "same line\nsame line\n", "a b c a b c a b c a b c",
       "end<|endoftext|>of text", "foo bar \u0085", "foo \u2028\n\u2029 ", " lead # | #\n\n# x\n# x", "don't   stop\n\n  now", "Home | News | About\n" + PROSE * 9, PROSE * 2000]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and repeated ids, odd texts, and extra columns whose names the operators add themselves."""
    rows = [(i, t, None, None if i % 3 else "s", None, "kept", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None, None), rows[4]], DOCS).cache()


def test_quality_counts_match_plain_loops(docs):
    for r in quality.clean_lines(docs).collect():
        words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", r.text or "") if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {w for w in windows if windows.count(w) > 1} if len(words) < 500 else set(windows)
        covered = {i + k for i, w in enumerate(windows) if w in again for k in range(3)}
        lines = [l for l in (r.text or "").split("\n") if l.strip(" \t\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_of_long_runs_of_spaces_takes_no_time(spark):
    rows = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(F.lit("a"), F.repeat(F.lit(" "), 1_000_000), F.lit("b .")).alias("text"))
    quality.clean_lines(rows.where("doc_id < 0")).collect()
    started = time.perf_counter()
    assert quality.clean_lines(rows).first().n_words == 3
    assert time.perf_counter() - started < 10


def test_quality_drops_lines_then_documents(spark):
    prose = "\n".join(" ".join(f"word{i * 9 + k}" for k in range(9)) + "." for i in range(12))
    menu = "\n".join(f"Home{i} | News{i} | About{i} | Contact{i}" for i in range(20))
    rows = [(1, prose + "\nAll rights reserved."), (2, prose + "\n" + menu)]
    good, bad = quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert good.kept and good.clean_text == prose
    assert not bad.base_failed and not bad.kept


def test_filter_on_verdict_keeps_long_texts_cheap(docs):
    assert quality.clean_lines(docs).where("kept").count() == 0


def test_mix_shares_words_by_weight(spark):
    rows = [(i, "w " * (1 + i % 9), None if i % 10 == 0 else f"s{i % 3}") for i in range(6000)]
    planned = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by = planned.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                       F.first("source_size").alias("size")).collect()
    assert abs(sum(r.target for r in by) - 1.5 * sum(r["size"] for r in by)) < 1e-6
    for r in by:
        assert r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) < 0.05 * r.target


def test_small_sources_come_near_their_target(spark):
    rows = [(i, "w " * (1 + (i * 37) % 400), f"s{i % 5}") for i in range(150)]
    planned = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in planned.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.03 * r.target


def test_mix_of_odd_rows_repeats_and_stays_equal(docs):
    first, second = (sorted(mixing.mix(docs).collect(), key=str) for _ in range(2))
    assert first == second and mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    urls = [("http://WWW.Example.com/en/1", "allow"), ("http://a.example.com/en/1?q", "block"), ("http://b.net/fr/", "block"),
            ("https://x.com", None), (None, None), ("no scheme", None), ("http://notexample.com/en/", "allow")]
    host, path = url_filter.url_parts(F.col("url"))
    found = spark.createDataFrame(urls, "url string, want string").select(
        "want", url_filter.longest_rule(host, path)["verdict"].alias("got")).collect()
    assert all(r.got == r.want for r in found)


def test_url_model_learns_wording(spark):
    urls = [("http://cheap-pills-shop.example.info/en/5",), ("http://botany.example.info/en/5",), (None,)]
    model = url_filter.fit(url_filter.labelled_urls(spark))
    got = url_filter.judge_urls(spark.createDataFrame(urls, "url string"), model).collect()
    assert [r.verdict for r in got] == ["block", "allow", "allow"]


def test_tokens_match_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        assert r.token_ids == known.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded_text == (r.text or "")
    digests = docs.select("text", bpe.token_digests(bpe.read_definition(path), F.col("text")).alias("d"))
    assert str(digests._jdf.queryExecution().optimizedPlan()).count("digests(") == 1
    for r in digests.collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert r.d.n_tokens == len(ids)
        assert r.d.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.d.decoded_sha256 == hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_toxicity_generalizes_to_unseen_forms():
    # Invented insults: a made-up stem with changing endings.
    clean = [f"we walked {w} along the quiet shore {i}" for i, w in enumerate(["slowly", "early", "together", "again"] * 20)]
    bad = [f"{t} grumblo{e}" for t, e in zip(clean, ["nik", "ster", "zot", "ling", "mat"] * 16)]
    model = toxicity.train(clean + bad, [0] * 80 + [1] * 80)
    high, low, empty = toxicity.score_texts(model, ["we walked early along the shore grumblofax", "we walked early along the shore", None], {})
    assert high > 0.7 > low and 0 <= empty <= 1


def test_toxicity_without_labels_scores_low(docs):
    scored = toxicity.score_documents(docs, toxicity.train([], []))
    assert scored.where("predicted = 0 and score between 0 and 1").count() == docs.count()


def test_language_of_odd_and_held_out_texts(spark, docs):
    words = {"en": "the cat and the dog were with their friends in this house".split(),
             "de": "der hund und die katze waren mit ihren freunden in diesem haus".split()}
    rows = [(i, " ".join(words[l][(i + k * 3) % 11] for k in range(8)), l) for i in range(60) for l in words]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert profiles.predict("the friends were in the house")[0] == "en"
    assert profiles.predict("die freunde waren in diesem haus")[0] == "de"
    got = {r.text: r.lang_pred for r in language.identify(docs, profiles).collect()}
    assert got[None] == got[""] == got[" \t\n"] == "und"
    assert language.learn_profiles(docs.limit(0)).predict("text") == ("und", 0.0)
