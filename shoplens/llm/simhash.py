"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A fingerprint sums up a text's word shingles in 64 bits; two texts are near-duplicates when
their fingerprints differ in few bits. Two fingerprints x and y that differ in at most r bits
meet half way: some value z lies within r/2 bits of both. So every fingerprint emits all its
variants within half the radius, and fingerprints that emit the same variant collide.

Only distinct fingerprints take part, so a group of exact copies costs one fingerprint.
With radius 3 half the radius is one bit, which leaves one bit over. The work is in two steps:

1. Whole fingerprints emit their one-bit variants. Whoever shares a variant differs in at most
   two bits, so members are linked to the smallest one without comparing pairs, and at most 65
   fingerprints can share a variant.
2. The bit left over is masked: the 64 bits are cut in three blocks, and with each block masked
   in turn the one-bit variants of the rest are emitted. Three differing bits always leave at
   most two outside some masked block. Only buckets that hold members of different groups of
   step 1 are looked at again, and only pairs between different groups are compared exactly.
   A dense group of thousands of near copies is one group by then and is not compared again.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.graph import connected_components
from shoplens.session import checkpoint_root

HASH_SEED = 42
BITS = 64
BLOCKS = ((0, 22), (22, 43), (43, 64))
# For each value of a byte, which of its bits are set, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles as an unsigned integer.

    Words are the stretches between ASCII white space, A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words (or NULL) has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    tally = np.zeros(8 * 256, np.int64)
    lanes = np.arange(8) * 256
    for at in range(0, count, CHUNK):
        tally += np.bincount((hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8) + lanes).ravel(), minlength=8 * 256)
    ones = (tally.reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    return of(text)


def _spread(prints: DataFrame) -> DataFrame:
    """Deals fingerprints over all shuffle partitions before each becomes many variants."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")


def _ball(prints: DataFrame) -> DataFrame:
    """Every fingerprint with its variants: itself and each of its 64 bits flipped."""
    return (_spread(prints).withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS))))
            .withColumn("variant", F.expr(f"fp ^ IF(bit = {BITS}, 0L, shiftleft(1L, bit))")).drop("bit"))


def _masked_balls(prints: DataFrame) -> DataFrame:
    """Per masked block, every fingerprint with that block cleared: itself and with each bit
    outside the block flipped."""
    # A flip of a block's own lowest bit is cleared with the block, which leaves the fingerprint itself.
    steps = [F.lit(low * BITS + bit) for low, high in BLOCKS for bit in range(BITS) if bit == low or not low <= bit < high]
    kept = " ".join(f"WHEN {low} THEN ~{_signed((1 << high) - (1 << low))}L" for low, high in BLOCKS)
    return (_spread(prints).withColumn("step", F.explode(F.array(*steps)))
            .withColumn("variant", F.expr(f"(fp ^ shiftleft(1L, step % {BITS})) & CASE CAST(step DIV {BITS} AS INT) {kept} END"))
            .drop("step"))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """(node, root) for distinct values ``fp`` linked, directly or through others, at three
    or fewer differing bits; roots themselves are left out."""
    checkpoint_root(prints.sparkSession)
    near = (_ball(prints).withColumn("first", F.min("fp").over(Window.partitionBy("variant")))
            .where("fp <> first").select("fp", "first").distinct())
    # Merge joins, as every broadcast table is built and held in the driver's memory.
    inner = connected_components(near, "fp", "first").hint("merge")
    grouped = prints.join(inner, prints["fp"] == inner["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("group")).checkpoint()

    bucket = Window.partitionBy("variant")
    members = (_masked_balls(grouped).withColumn("low", F.min("group").over(bucket)).withColumn("high", F.max("group").over(bucket))
               .where("low <> high").drop("low", "high").checkpoint())
    a, b = members.alias("a"), members.alias("b")
    across = (a.join(b, (F.col("a.variant") == F.col("b.variant")) & (F.col("a.group") < F.col("b.group"))
                     & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= 3))
              .select(F.col("a.group").alias("one"), F.col("b.group").alias("other")).distinct())
    outer = connected_components(across, "one", "other").hint("merge")
    return (grouped.join(outer, grouped["group"] == outer["node"], "left")
            .select(F.col("fp").alias("node"), F.coalesce("root", "group").alias("root")).where("node <> root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is a signed 64-bit integer; ``component_id`` is the smallest id among the
    rows reachable through links of at most three differing bits. NULL and empty texts have
    fingerprint 0 and link like any other. Repeated rows each get a row. Rows without an id
    take no part in the search: their component is NULL. An empty table gives an empty result.
    """
    rows, rooted = _rooted(docs, id_col, text_col, shingle_words)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fp", "component_id")
    return rows.join(components, "fp", "left").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def _rooted(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """(id, twin, fp) of every row, with a hash of its text, and (fp, first_id, root) of every
    fingerprint of a row with an id; equal roots make a group."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("twin"), fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    prints = rows.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    groups = fingerprint_groups(prints.select("fp")).hint("merge")
    return rows, prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")).checkpoint()


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id`` and, where
    texts share it, of the smallest hash of the text. Rows without an id all stay.
    """
    rows, rooted = _rooted(docs, "doc_id", "text", shingle_words)
    kept = (rows.where("id IS NOT NULL").join(rooted, "fp").groupBy("root").agg(F.min(F.struct("id", "twin")).alias("kept"))
            .select(F.struct("kept.id", "kept.twin").alias("key")))
    row_key = F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("twin"))
    keyed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), row_key.alias("key"))
    return (keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
            .unionByName(docs.where("doc_id IS NULL")))
