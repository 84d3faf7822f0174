"""Groups of similar rows: links inside buckets, and connected components.

Similar rows meet in buckets.  Large groups of copies share their buckets, so
all pairs of a bucket are never listed.  Each row is first compared with its
bucket's smallest row.  That joins most of each group.  Rows outside the largest
component of their bucket are then searched against the others: as joined pairs
where those are few, and in blocks of rows where a group is large.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.byte_hash import shingle_sets
from claimcast.llm.tables import stored

BLOCK = 1000
MOST_PAIRS = 2000


def _closer(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step on ``edges`` (a, b), where a > b."""
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = large.join(large.groupBy("a").agg(F.min("b").alias("least")), "a")
    return stored(moved.select(F.inline(F.array(
        F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        .filter("a != b").distinct(), "links")


def _labels(edges: DataFrame) -> DataFrame:
    """node and component: the smallest node that each is linked to, itself if none is smaller."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("component")), F.struct(F.col("b").alias("node"), F.col("b").alias("component")))))
    return ends.groupBy("node").agg(F.min("component").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (smallest node reachable) for all nodes of ``links`` (a, b).

    Alternates large-star and small-star steps: each node's neighbours are linked to the
    smallest of them until only stars are left, in a logarithmic number of steps.
    """
    edges, state = _closer(_downward(links)), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        edges, state = _closer(edges), now
    return _labels(edges)


def search_in_blocks(rows: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between minor rows and other components of their region.

    Shingle sets are compared in full, and each block gives one link per row and component.
    ``rows`` has region, node, component, minor, blocks and minor_blocks.  Both sides are
    dealt into blocks of about BLOCK rows, so a task holds two blocks whatever the group's
    size.  Rows of one component are not paired.
    """
    def compare(minors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(minors) and len(others):
            sets = [s for _, s in shingle_sets([t.lower() for t in [*minors["text"], *others["text"]]], width)]
            sizes = np.array([len(s) for s in sets])
            shingles, ids = np.unique(np.concatenate(sets), return_inverse=True)
            ends = np.cumsum(sizes)
            rest, starts = ids[ends[len(minors) - 1]:], ends[len(minors) - 1:-1] - ends[len(minors) - 1]
            other_nodes, other_components = others["node"].to_numpy(), others["component"].to_numpy()
            held = np.zeros(len(shingles), np.int32)
            for i, (node, component) in enumerate(zip(minors["node"], minors["component"], strict=True)):
                own = ids[ends[i] - sizes[i]:ends[i]]
                held[own] = 1
                both = np.add.reduceat(held[rest], starts)
                held[own] = 0
                similar = 100 * both >= percent * (sizes[i] + sizes[len(minors):] - both)
                hits = np.flatnonzero(similar & (other_components != component))
                found += [(node, other_nodes[hits[i]]) for i in np.unique(other_components[hits], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"])

    placed = stored(rows.join(texts.select("node", F.col("text").cast("binary").alias("text")), "node"), "large-region-texts")

    def dealt(side: DataFrame, own: str, other: str, own_block: str, other_block: str) -> DataFrame:
        # New column identities, since both sides come from the same rows.
        return side.select(*(F.col(c).alias(c) for c in ("region", "node", "component", "text")),
                           F.pmod(F.xxhash64("node"), F.col(own)).alias(own_block),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other_block))

    keys = ["region", "minor_block", "block"]
    minors = dealt(placed.filter("minor"), "minor_blocks", "blocks", "minor_block", "block").groupBy(*keys)
    others = dealt(placed, "blocks", "minor_blocks", "block", "minor_block").groupBy(*keys)
    return minors.cogroup(others).applyInPandas(compare, "a bigint, b bigint")


def shared_buckets(posts: DataFrame, name: str) -> DataFrame:
    """key, node and head (smallest node of the key) of the keys in ``posts`` that several nodes have."""
    heads = posts.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    return stored(posts.join(heads.select("key", "head"), "key"), name)


def bucket_components(buckets: DataFrame, texts: DataFrame, width: int, percent: int,
                      confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """node and component of the rows that ``buckets`` (key, node, head) bring together.

    ``confirm`` takes pairs (a, b) and returns those whose ``width``-word shingle sets are
    similar to ``percent``; ``texts`` has node and text.  No link between rows of a bucket is
    missed, except where both rows are in one component already.  Rows without a link are
    absent.  Nodes are bigint.
    """
    tested = buckets.filter("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    # Two steps join most of each group.  Rows with one label are linked, which is all that's needed here.
    links = _closer(_closer(_downward(stored(confirm(tested), "similar-pairs"))))

    placed = buckets.join(_labels(links), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("top"))
    # Buckets with the same largest component form a region; two rows alone were compared above.
    split = largest.filter("parts > 1").select("key", F.col("top.component").alias("region"))
    members = placed.join(split, "key").select("region", "node", "component").distinct().withColumn(
        "minor", F.col("component") != F.col("region"))
    regions = members.groupBy("region").agg(F.count("*").alias("n"), F.sum(F.col("minor").cast("bigint")).alias("m")).filter("n > 2")
    rows = stored(members.join(regions, "region").select(
        "region", "node", "component", "minor", (F.col("n") * F.col("m") > MOST_PAIRS).alias("large"),
        F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("m") / BLOCK).alias("minor_blocks")), "split-regions")
    few = rows.filter("not large")
    joined = few.filter("minor").select("region", F.col("node").alias("x"), F.col("component").alias("of")).join(few, "region").filter(
        "of != component and (not minor or x < node)").select(F.col("x").alias("a"), F.col("node").alias("b"))
    more = stored(confirm(joined.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()), "similar-pairs")
    # Written on their own, so that Spark sees how few they are before it shuffles any text.
    large = stored(rows.filter("large"), "large-regions")
    across = stored(search_in_blocks(large, texts, width, percent), "links-across-blocks")
    return connected_components(more.unionByName(across).unionByName(links))
