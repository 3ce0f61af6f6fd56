"""Byte-level BPE encoding and decoding with a public vocabulary file.

A piece of text starts as a doubly linked list of byte symbols. A priority queue
holds the merge rank of each neighbouring pair; the lowest rank is merged first,
and entries whose symbols have changed meanwhile are skipped. Decoding joins the
vocabulary's byte strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tables import read_documents

#: How byte-level vocabularies of this kind split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MAX_CACHED_PIECES = 400_000
MAX_CACHED_LENGTH = 64


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Bytes that are visible in Latin-1 stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Tokenizer:
    """Encoder and decoder over the contents of a vocabulary file of the tokenizers library."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        of_character = byte_characters()
        vocabulary = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings: dict[int, bytes] = {i: bytes(of_character[c] for c in t) for t, i in vocabulary.items()}
        self.strings |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for character, b in of_character.items():
            self.byte_ids[b] = vocabulary[character]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(model["model"]["merges"])}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.cache: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece."""
        ids = [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        end = len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(found[0], i, ids[i], ids[i + 1], found[1])
                 for i in range(end - 1) if (found := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, at, left, right, merged = heapq.heappop(queue)
            nxt = after[at]
            if ids[at] != left or nxt >= end or ids[nxt] != right:
                continue  # stale: one of the two symbols was merged away
            ids[at], ids[nxt] = merged, -1
            after[at] = following = after[nxt]
            if following < end:
                before[following] = at
                if found := self.merges.get((merged, ids[following])):
                    heapq.heappush(queue, (found[0], at, merged, ids[following], found[1]))
            if (previous := before[at]) >= 0 and (found := self.merges.get((ids[previous], merged))):
                heapq.heappush(queue, (found[0], previous, ids[previous], merged, found[1]))
        return tuple(i for i in ids if i >= 0)

    def encode(self, text: str) -> array:
        """Token ids of a whole text; special tokens written in it become their own ids."""
        out, cache = array("i"), self.cache
        for k, part in enumerate(self.split_special.split(text) if self.split_special else [text]):
            if k % 2:
                out.append(self.special[part])
                continue
            for piece in PIECES.findall(part):
                ids = cache.get(piece)
                if ids is None:
                    ids = self.merge(piece)
                    if len(piece) <= MAX_CACHED_LENGTH:
                        if len(cache) >= MAX_CACHED_PIECES:
                            cache.clear()
                        cache[piece] = ids
                out.extend(ids)
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; unknown ids are skipped, broken UTF-8 becomes U+FFFD."""
        strings = self.strings
        try:
            joined = b"".join([strings[i] for i in ids])
        except KeyError:
            joined = b"".join([strings.get(i, b"") for i in ids])
        return joined.decode("utf-8", "replace")


_open: dict[int, Tokenizer] = {}


def _tokenizer(definition: str) -> Tokenizer:
    """One tokenizer per worker process and vocabulary."""
    key = hash(definition)
    if key not in _open:
        _open[key] = Tokenizer(definition)
    return _open[key]


def read_definition(path: str) -> str:
    """Contents of a vocabulary file, read where the job starts and sent along with it (1 to 2 MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_ids(definition: str, text: Column) -> Column:
    """Array of token ids; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        rows = [tokenizer.encode(t.as_py() or "") for t in batch]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        values = np.frombuffer(b"".join(r.tobytes() for r in rows), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return encode(text)


def token_text(definition: str, ids: Column) -> Column:
    """Text of an array of token ids; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        return pa.array([tokenizer.decode(row.values.to_pylist()) if row.is_valid else "" for row in batch], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with token_ids and n_tokens. Columns of these names are replaced; null texts have no tokens."""
    return (docs.withColumn("token_ids", token_ids(read_definition(vocabulary), F.col("text")))
            .withColumn("n_tokens", F.size("token_ids").cast("long")))


def decode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with decoded_text, the text that token_ids stand for."""
    return docs.withColumn("decoded_text", token_text(read_definition(vocabulary), F.col("token_ids")))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(definition: str, text: Column) -> Column:
    """Struct of n_tokens, ids_sha256 and decoded_sha256, from one pass over each text.

    The text is encoded and its ids are decoded again in the same task, so token
    ids, which are larger than the text, never leave it. A null text counts as empty.
    """

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batch: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        rows = []
        for value in batch:
            ids = tokenizer.encode(value.as_py() or "").tolist()
            written = ",".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(written).hexdigest(),
                         hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()))
        counts, of_ids, of_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    digests = token_digests(read_definition(default_vocabulary()), F.col("text"))
    return read_documents(spark, root).select("doc_id", digests.alias("_d")).select("doc_id", "_d.*")
