"""Token-id files: Parquet list columns that readers can open selectively.

Documents are stored in ascending order of id. Each file has the token ids as a list column,
encoded by dictionary (ids of a vocabulary are few and repeat) and beside it narrow columns
with the document's id, place and token count. Row groups and pages are kept small enough
that the column statistics and page indexes let a reader fetch the tokens of a range of
documents, or the counts alone, without reading the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000
WORDS_PER_CALL = 200
WORDS_KEPT = 1_000_000
TEXTS_AT_ONCE = 500
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(r"[\S\x1c-\x1f]+")


def _split(text: str) -> list[str]:
    """Words between white space. The control characters that ``str.split`` also splits at are
    no white space to a tokenizer."""
    return WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()


class WordEncoder:
    """Encodes with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer never merges across white space, so a text's ids are those of its words
    in order. New words are encoded in long strings with a special token between them, which
    costs far less than a call per word. At most about ``WORDS_KEPT`` words are remembered.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.mark, self.mark_id = next(iter(self.special.items()))
        self.find_special = re.compile("|".join(map(re.escape, self.special))).search
        self.known: dict[str, bytes] = {}
        if self._ids("a b") != self._ids("a") + self._ids("b"):
            raise ValueError("the tokenizer keeps white space; word by word encoding needs one that drops it")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        if self.find_special(" ".join(words)):
            for word in filter(self.find_special, words):
                self.known[word] = self._ids(word)
            words = [w for w in words if not self.find_special(w)]
        groups = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        joined = self.tokenizer.encode_batch_fast([self.mark.join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, joined):
            ids = np.array(encoding.ids, "<u4")
            ends = [*(4 * np.flatnonzero(ids == self.mark_id)).tolist(), 4 * len(ids)]
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                self.known[word] = raw[start:end]
                start = end + 4

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        words = [_split(t) for t in texts]
        self._learn([w for w in set(chain.from_iterable(words)) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Array of a text's token ids with ``end_id`` after them; NULL counts as the empty text."""

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        ids, ends = [], [0]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            for found in encoder.encode_all([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]):
                ids += (found, end)
                ends.append(ends[-1] + len(found) // 4 + 1)
        flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return of(text)


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_file: str | None = None, end_id: int = 1) -> None:
    """Writes the token ids of every text to ``path``, in ascending order of id.

    Columns: ``doc_id``, ``place`` (grows with the order of the documents over all files),
    ``n_tokens`` and ``tokens``. Documents with NULL as id come first; documents that share an
    id are ordered by their text. ``tokenizer_file`` must be readable on every executor; by
    default it is the 49k word vocabulary in ``TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.select("doc_id", F.monotonically_increasing_id().alias("place"), token_ids(F.col("text"), file, end_id).alias("tokens"))
     .select("doc_id", "place", F.size("tokens").cast("long").alias("n_tokens"), "tokens")
     .write.option("parquet.enable.dictionary", "true").option("parquet.block.size", str(ROW_GROUP_BYTES))
     .option("parquet.page.size", str(PAGE_BYTES)).option("parquet.page.row.count.limit", str(PAGE_ROWS))
     .option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; select only the columns needed, filters on ``doc_id`` skip pages."""
    return spark.read.parquet(path)


def document_starts(stored: DataFrame) -> DataFrame:
    """``stored`` with ``start``: the tokens of all documents before each one.

    Sums run within each written file's documents, then over one total per file."""
    chunk = F.shiftright("place", 33)  # the task that wrote the document
    rows = stored.withColumn("_chunk", chunk)
    totals = rows.groupBy("_chunk").agg(F.sum("n_tokens").alias("_tokens"))
    before = totals.select("_chunk", (F.sum("_tokens").over(Window.orderBy("_chunk")) - F.col("_tokens")).alias("_before"))
    within = F.sum("n_tokens").over(Window.partitionBy("_chunk").orderBy("place")) - F.col("n_tokens")
    return rows.withColumn("_within", within).join(before, "_chunk").withColumn(
        "start", F.col("_before") + F.col("_within")).drop("_chunk", "_before", "_within")


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers; 0 for NULL."""
    data = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
    ends = (4 * tokens.offsets.to_numpy().astype(np.int64)).tolist()
    return pa.array([zlib.crc32(data[start:end]) for start, end in zip(ends, ends[1:])], pa.int64())
