"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

A text is split into words by the vocabulary's pattern, and each word starts as one token
per byte. Token-position rows are joined with the merge table, and every word's pair of
lowest rank is contracted, leftmost first, in a recursive query until no word has a pair
left to merge. Decoding joins token ids with their bytes and puts them together in order.

Spark deals the texts over tasks; a task encodes each distinct word once and keeps the
result for later texts, in bounded memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# How the vocabulary splits text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_AT_ONCE = 40_000
WORDS_KEPT = 400_000
TEXT_AT_ONCE = 2_000_000

# Each step contracts, in every word, the pair of lowest rank wherever it occurs. Only a pair of
# one token with itself can overlap: in a run of that token, which begins after ``edge``, every
# second place starts a pair, so pairs are taken from the left.
ENCODE_SQL = """
WITH RECURSIVE step(word, pos, token, live) AS (
  SELECT word, pos, token, true FROM letters
  UNION ALL
  SELECT word, pos, CASE WHEN merged = best AND (token <> follower OR (place - edge) % 2 = 1) THEN best ELSE token END,
         best IS NOT NULL
  FROM (
    SELECT p.*, m.merged, min(m.merged) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS best,
           lag(m.merged) OVER w AS merged_before, lag(p.token) OVER w AS token_before,
           coalesce(max(CASE WHEN p.token <> p.follower THEN p.place END)
                    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS edge
    FROM (SELECT word, pos, token, row_number() OVER v AS place, lead(token) OVER v AS follower
          FROM step WHERE live WINDOW v AS (PARTITION BY word ORDER BY pos)) p
    LEFT JOIN merges m ON m.pair = p.token * 1048576::BIGINT + p.follower
    WINDOW w AS (PARTITION BY p.word ORDER BY p.pos))
  WHERE NOT coalesce(merged_before = best AND (token_before <> token OR (place - 1 - edge) % 2 = 1), false))
SELECT word, token FROM step WHERE NOT live ORDER BY word, pos
"""

# Token ids of each text back to bytes, in order.
DECODE_SQL = """
SELECT text, string_agg(letters, '' ORDER BY place) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


class ByteBpe:
    """A byte-level BPE vocabulary given as token ranks, held in an in-memory DuckDB database."""

    def __init__(self, rank_file: str, pattern: str = PATTERN):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = [(ranks[token[:i]] * 1048576 + ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self._table("merges", pair=np.array([m[0] for m in merges], np.int64), merged=np.array([m[1] for m in merges], np.int32))
        self._table("vocabulary", token=np.fromiter(ranks.values(), np.int32), letters=[t.hex() for t in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _learn(self, words: list[str]) -> None:
        """Encodes words and keeps their ids as bytes, 32 bits each."""
        pieces = [w.encode("utf-8") for w in words]
        sizes = np.array([len(p) for p in pieces])
        self._table("letters", word=np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
                    pos=np.arange(sizes.sum(), dtype=np.int32), token=self.first[np.frombuffer(b"".join(pieces), np.uint8)])
        done = self.db.execute(ENCODE_SQL).fetchnumpy()
        ids = done["token"].astype("<u4").tobytes()
        ends = np.searchsorted(done["word"], np.arange(len(pieces)), side="right") * 4
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = ids[start:end]
            start = end

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; new words are encoded together."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        split = [self.split(text) for text in texts]
        new = [w for w in set(chain.from_iterable(split)) if w not in self.known]
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[at:at + WORDS_AT_ONCE])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode_all(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of token ids stands for."""
        sizes = np.array([len(ids) // 4 for ids in encoded])
        self._table("tokens", text=np.repeat(np.arange(len(encoded), dtype=np.int32), sizes),
                    place=np.arange(sizes.sum(), dtype=np.int32), token=np.frombuffer(b"".join(encoded), "<u4").astype(np.int32))
        out = [b""] * len(encoded)
        for text, letters in self.db.execute(DECODE_SQL).fetchall():
            out[text] = bytes.fromhex(letters)
        return out


@lru_cache(maxsize=1)
def _vocabulary(rank_file: str) -> ByteBpe:
    return ByteBpe(rank_file)


def _groups(texts: list[str], limit: int) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` characters together; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _coded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Codes batches of (id, text). Results are handed over group by group, so that a task never
    holds those of a whole batch."""
    vocabulary = _vocabulary(path)
    for batch in batches:
        start = 0
        for group in _groups([t or "" for t in batch.column(1).to_pylist()], TEXT_AT_ONCE):
            encoded = vocabulary.encode_all(group)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(group)), pa.array(encoded, pa.binary()),
                                              pa.array(vocabulary.decode_all(encoded), pa.binary())], [batch.schema.names[0], "token_ids", "decoded"])
            start += len(group)


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """(id, token_ids, decoded): each text's token ids and the bytes they decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers. One row per input row, in any
    order; NULL counts as the empty text, which has no tokens. Text is never cut. ``rank_file``
    must be readable on every executor; by default it is the 50k rank file in ``TOKENIZER_DIR``.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    given = docs.select(docs[id_col], docs[text_col])
    return given.mapInArrow(lambda batches: _coded(batches, path), StructType([given.schema[0], StructField("token_ids", BinaryType()), StructField("decoded", BinaryType())]))
