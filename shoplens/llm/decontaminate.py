"""Benchmark passages leaked into documents, found by SimHash over item-sized windows.

For every benchmark item, windows with as many words as the item slide over a document. A
window's SimHash is compared with the items' by multi-index Hamming blocks: fingerprints
within the radius agree in at least one of four blocks up to a quarter of the radius, so
looking up the neighbours of each block finds all of them. The pairs found are then verified
by the exact weighted similarity of their word shingles.

Windows whose shingles mostly occur in no item cannot reach the similarity; they are passed
over before hashing, which loses nothing and leaves most documents without any window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
ITEMS_AT_ONCE = 5000
WINDOWS_AT_ONCE = 2000


def _mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly; different inputs give different outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _near_blocks() -> np.ndarray:
    """Every change of a block by at most a quarter of the radius, as bits to flip."""
    most = RADIUS // BLOCKS
    return np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(BLOCK_BITS), n)], np.int64)


def _shingle_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for each run of ``size`` words, given a number per word."""
    count = max(len(words) - size + 1, 0)
    codes = np.zeros(count, np.uint64)
    for i in range(size if count else 0):
        codes = _mix(codes * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
    return codes


class Items:
    """Benchmark items of one shingle length, indexed by shingle and by fingerprint block."""

    def __init__(self, items: list[tuple], words: list[list[bytes]], shingle_words: int, similarity: float,
                 seen_in: dict[int, int], total: int):
        """``seen_in`` says for every shingle code how many of all ``total`` items have it."""
        self.shingle_words, self.similarity = shingle_words, similarity
        self.ids = items
        self.vocabulary = {w: xxhash.xxh64_intdigest(w) for ws in words for w in ws}
        codes = [self._codes(ws) for ws in words]
        self.codes = np.unique(np.concatenate(codes))
        # A shingle weighs more the fewer items have it; one that no item has weighs most.
        counts = np.array([seen_in[c] for c in self.codes.view(np.int64).tolist()])
        self.weights = np.append(np.log1p(total / counts), np.log1p(total))
        places = [np.searchsorted(self.codes, c) for c in codes]
        self.counts = [Counter(p.tolist()) for p in places]
        self.sizes = np.unique([len(p) for p in places])
        self.prints = np.array([self._prints(c, p, np.array([0]), np.array([len(p)]))[0] for c, p in zip(codes, places)], np.uint64)
        self.index = []
        for block in range(BLOCKS):
            keys = (self._block(self.prints, block)[:, None] ^ _near_blocks()[None, :])
            order = np.argsort(keys, axis=None, kind="stable")
            starts = np.searchsorted(keys.ravel()[order], np.arange((1 << BLOCK_BITS) + 1))
            self.index.append((starts, (order // keys.shape[1]).astype(np.int32)))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def _codes(self, words: list[bytes]) -> np.ndarray:
        """A 64-bit code for each shingle; 0 stands for words that no item has."""
        return _shingle_codes(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words)), self.shingle_words)

    def _prints(self, codes: np.ndarray, places: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Weighted SimHash of the shingles from each start up to its end."""
        low = int(starts.min())
        part = slice(low, int(ends.max()))
        bits = np.unpackbits(_mix(codes[part]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        signed = (2.0 * bits - 1) * self.weights[places[part]][:, None]
        sums = np.vstack([np.zeros(64), np.cumsum(signed, axis=0)])
        return np.packbits(sums[ends - low] - sums[starts - low] > 1e-9, axis=1, bitorder="little").view(np.uint64).ravel()

    def _similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        own, other = self.counts[item], Counter(window.tolist())
        both = sum(self.weights[s] * min(n, other[s]) for s, n in own.items() if s in other)
        total = sum(self.weights[s] * n for s, n in own.items()) + sum(self.weights[s] * n for s, n in other.items())
        return both / (total - both)

    def _windows(self, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts and ends of item-sized windows with enough known shingles, a size at a time."""
        weight = self.weights[places]
        total = np.concatenate([[0.0], np.cumsum(weight)])
        known = np.concatenate([[0.0], np.cumsum(np.where(places < len(self.codes), weight, 0))])
        for size in np.unique(np.minimum(self.sizes, len(places))):
            if known[-1] < self.similarity * size * self.weights.min():
                break
            starts = np.flatnonzero(known[size:] - known[:-size] >= self.similarity * (total[size:] - total[:-size]) - 1e-9)
            for at in range(0, len(starts), WINDOWS_AT_ONCE):
                yield starts[at:at + WINDOWS_AT_ONCE], starts[at:at + WINDOWS_AT_ONCE] + size

    def matches(self, words: list[bytes]) -> dict[int, tuple[float, int, int]]:
        """Item number -> (similarity, first word, last word) of its best window."""
        codes = self._codes(words)
        places = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        places = np.where(self.codes[places] == codes, places, len(self.codes))
        best: dict[int, tuple[float, int, int]] = {}
        if not len(codes) or (places == len(self.codes)).all():
            return best
        for starts, ends in self._windows(places):
            # Windows far apart are hashed apart, so that only their own stretch is in memory.
            for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) > 1000) + 1):
                for window, item in self._near(self._prints(codes, places, starts[part], ends[part])):
                    start, end = int(starts[part[window]]), int(ends[part[window]])
                    alike = self._similarity(item, places[start:end])
                    if alike >= self.similarity and alike > best.get(item, (0,))[0]:
                        best[item] = (alike, start, end + self.shingle_words - 2)
        return best

    def _near(self, prints: np.ndarray) -> list[tuple[int, int]]:
        """(place in ``prints``, item) wherever they differ in at most ``RADIUS`` bits, in order."""
        found = []
        for block, (starts, order) in enumerate(self.index):
            key = self._block(prints, block)
            counts = starts[key + 1] - starts[key]
            window = np.repeat(np.arange(len(prints)), counts)
            item = order[np.arange(len(window)) + np.repeat(starts[key] - np.cumsum(counts) + counts, counts)]
            close = np.bitwise_count(self.prints[item] ^ prints[window]) <= RADIUS
            found.append(window[close] * len(self.prints) + item[close])
        return [divmod(pair, len(self.prints)) for pair in np.unique(np.concatenate(found)).tolist()]


def _words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").lower().split() if text else []


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, last_word): items found in documents.

    One row for each document and item, with the item's best window; words count from 0 and
    are the stretches between white space, in lower case. Items shorter than a shingle must
    occur word for word. NULL or empty texts on either side match nothing. Repeated documents
    each get their rows; repeated items are reported under each id. Items are taken in blocks
    of at most ``ITEMS_AT_ONCE``, and documents are read once per block, so memory stays
    bounded however many items there are. Shingles are weighed by all items, whatever the blocks.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")

    @F.pandas_udf("struct<length:int,codes:array<long>>")
    def shingles(texts: pd.Series) -> pd.DataFrame:
        words = [np.array([xxhash.xxh64_intdigest(w) for w in _words(t)], np.uint64) for t in texts]
        lengths = [min(shingle_words, len(w)) for w in words]
        return pd.DataFrame({"length": lengths, "codes": [np.unique(_shingle_codes(w, n)).view(np.int64) for w, n in zip(words, lengths)]})

    coded = items.select("item_id", "text", shingles("text").alias("_s")).select("item_id", "text", "_s.*").where("length > 0")
    totals = {r["length"]: r["count"] for r in coded.groupBy("length").count().collect()}
    seen = coded.select("length", F.explode("codes").alias("code")).groupBy("length", "code").count()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    match = T.StructType([
        T.StructField("item_id", benchmark.schema["item_id"].dataType), T.StructField("similarity", T.DoubleType()),
        T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())])
    found = None
    for block in range(blocks):
        chosen = coded.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r["item_id"], _words(r["text"])) for r in chosen.select("item_id", "text").collect()]
        own = chosen.select("length", F.explode("codes").alias("code")).distinct()
        seen_in: dict[int, dict[int, int]] = {}
        for r in seen.join(own, ["length", "code"]).collect():
            seen_in.setdefault(r["length"], {})[r["code"]] = r["count"]
        by_length: dict[int, list] = {}
        for item, words in rows:
            if words:
                by_length.setdefault(min(shingle_words, len(words)), []).append((item, words))
        indexes = [Items([i for i, _ in group], [w for _, w in group], length, similarity, seen_in[length], totals[length])
                   for length, group in by_length.items()]

        @F.pandas_udf(T.ArrayType(match))
        def search(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: [
                {"item_id": index.ids[i], "similarity": alike, "first_word": first, "last_word": last}
                for words in [_words(text)] for index in indexes for i, (alike, first, last) in index.matches(words).items()])

        part = docs.select("doc_id", F.explode(search("text")).alias("_match")).select("doc_id", "_match.*")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an id stay."""
    leaked = find_leaks(docs.where("doc_id IS NOT NULL"), benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
