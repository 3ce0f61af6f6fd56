"""The corpus pipeline and each of its stages, on made-up documents with odd rows among them."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from cadence.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size string"
WORDS = [a + b + c for a in ("ka", "mo", "ri", "tul", "ven") for b in ("da", "ner", "so", "li") for c in ("", "m", "ta", "ro")]


def _prose(draw: random.Random, n_words: int) -> str:
    text = []
    while n_words > 0:
        n = min(12, n_words)
        text.append(" ".join(draw.choice(WORDS) for _ in range(n)).capitalize() + ".")
        n_words -= n
    return "\n".join(text)


def _write_corpus(spark, root: str) -> dict[int, str]:
    draw = random.Random(3)
    texts = {i: _prose(draw, 120) for i in range(1, 41)}
    texts |= {i: texts[i - 20] + " Grubbo." for i in range(41, 46)}  # near copies of 21 to 25
    texts |= {i: _prose(draw, 60) + "\nYou zorgfool, zorgfools and zorgish zorgs." for i in range(60, 80)}  # made-up insults
    texts |= {90: None, 91: "", 92: "Too short.", 93: _prose(draw, 60_000)}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 2}", len(t or ""), False, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(60 <= i < 80)) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return texts


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    root = str(tmp_path)
    texts = _write_corpus(spark, root)
    docs, ids = spark.read.parquet(f"{root}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, root)
        if k < 4:
            assert docs.columns == corpus_pipeline.COLUMNS
        docs.write.parquet(f"{root}/stage-{k}")
        docs = spark.read.parquet(f"{root}/stage-{k}")
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    clean = {i for i in texts if i < 46 or i == 93}
    assert set(ids["quality rules"]) == clean | set(range(60, 80))
    assert set(ids["toxicity"]) == clean
    assert sorted(ids["near duplicates"]) == sorted(clean - set(range(41, 46)))
    assert set(ids["source mix"]) <= clean - set(range(41, 46)) and sorted(ids["source mix"]) == sorted(ids["tokens"])
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = {r.doc_id: r.decoded_text for r in bpe.decode_documents(docs, vocabulary).collect()}
    assert decoded == {i: texts[i] for i in decoded}


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
