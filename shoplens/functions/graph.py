"""Connected components of a link table, without a limit on chain length or group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def _hook(links: DataFrame) -> DataFrame:
    """(node, root): each node with a smaller neighbour points at the smallest one, and the
    pointers are then followed to their ends, doubling the distance each time."""
    parents = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root")).checkpoint()
    while True:
        above = parents.select(F.col("node").alias("_at"), F.col("root").alias("_above")).hint("merge")
        jumped = parents.join(above, parents["root"] == above["_at"], "left").select(
            "node", F.coalesce("_above", "root").alias("root"), F.col("_above").isNotNull().alias("_moved")).checkpoint()
        parents = jumped.select("node", "root")
        if jumped.where("_moved").isEmpty():
            return parents


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component.

    ``left`` and ``right`` name two columns of one orderable type; a row links their
    values. ``root`` is the smallest value reachable. Nodes that are absent from the result
    are their own root. Links with a NULL end are ignored.

    Every node hooks onto its smallest neighbour, pointers are followed to their ends, and
    the links are redrawn between the remaining roots. A round at least halves the nodes
    that still have links and following a chain takes the logarithm of its length, so a
    chain of thousands ends in a few rounds. All steps are grouped minimums (pre-aggregated)
    and joins against one row per node, so a node with very many links splits over tasks. The
    joins are merges: every round would otherwise leave a broadcast table in the driver's memory.
    """
    checkpoint_root(links.sparkSession)
    open_links = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")).distinct().checkpoint()
    labels = None
    while True:
        hooked = _hook(open_links)
        if labels is None:
            labels = hooked
        else:
            ends = hooked.select(F.col("node").alias("_at"), F.col("root").alias("_end")).hint("merge")
            labels = labels.join(ends, labels["root"] == ends["_at"], "left").select(
                "node", F.coalesce("_end", "root").alias("root")).unionByName(hooked)
        hi = hooked.select(F.col("node").alias("hi"), F.col("root").alias("_hi")).hint("merge")
        lo = hooked.select(F.col("node").alias("lo"), F.col("root").alias("_lo")).hint("merge")
        open_links = (open_links.join(hi, "hi").join(lo, "lo", "left")
                      .select(F.col("_hi").alias("a"), F.coalesce("_lo", "lo").alias("b")).where("a <> b")
                      .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint())
        if open_links.isEmpty():
            return labels
        labels = labels.checkpoint()
