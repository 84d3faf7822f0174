"""Near-duplicate documents by an inverted join of MinHash signatures.

Documents with equal shingle sets are one class from the start.  Each class has
a MinHash signature and is posted under its coordinate values.  Values that one
class alone has can't collide and are skipped.  Two classes that agree on enough
coordinates must share one within the prefix of their rarest values, so only
prefixes are joined.  Pairs over the match threshold are then confirmed on
their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.llm.byte_hash import balanced, shingle_sets
from claimcast.llm.link_groups import bucket_components, shared_buckets
from claimcast.llm.tables import read_table, stored, with_ids
from claimcast.operators.skew import skew_safe_join

COORDINATES = 48
# A pair of similarity 0.8 agrees on fewer of 48 coordinates with a probability of 3e-6.
LEAST_MATCHES = 25
_FACTORS = np.random.default_rng(7).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """id, n_shingles, shingle_set (digest of the set), signature, from columns id and text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").lower() for t in batch.column(1).to_pylist()]
            for part in balanced([len(t) for t in texts]):
                sets = [s for _, s in shingle_sets(texts[part], width)]
                mins = [(s[:, None] * _FACTORS).min(0).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[part], pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.cumsum([0] + [len(m) for m in mins]).astype(np.int32), np.concatenate(mins)),
                ], names=["id", "n_shingles", "shingle_set", "signature"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, shingle_set binary, signature array<bigint>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``texts`` has node and text.  Sets hold the shingles themselves, not hashes.  Pairs are
    written first, so that only texts that occur in one are shuffled.
    """
    def words(text: bytes) -> frozenset[tuple[bytes, ...]]:
        found = text.lower().split()
        return frozenset(zip(*(found[i:] for i in range(width)), strict=False)) if len(found) >= width else frozenset([tuple(found)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, frozenset()
        for batch in batches:
            keep = []
            for first, second in zip(batch.column(2), batch.column(3), strict=True):
                if (text := first.as_py()) != last:
                    last, known = text, words(text)
                other = words(second.as_py())
                both = len(known & other)
                keep.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    pairs = stored(pairs, "compared-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    held = stored(with_ids(texts, nodes, "node").select("node", F.col("text").cast("binary").alias("text")), "compared-texts")
    return (pairs.join(held.toDF("b", "second"), "b").join(held.toDF("a", "first"), "a")
            .select("a", "b", "first", "second").mapInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents are linked when ``width``-word shingle sets have a Jaccard similarity of at least
    ``percent`` (80 or more); ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that document.  A-Z match a-z; a text with fewer words is one shingle.  Null,
    empty and blank texts are linked with nothing.  Ids must be unique, except null ones: such
    rows join their group but can't lead it, so they are kept only if no row of it has an id.
    """
    if percent < 80:
        raise ValueError("the match threshold is set for similarities of 80 percent or more")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(signatures(texts, width), "signatures")
    filled = signed.filter("n_shingles > 0")
    # The smallest id brings its signature along, so that no join has to fetch it.
    classes = stored(filled.groupBy("shingle_set").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.min_by("signature", "id").alias("signature")), "signature-classes")
    own = classes.filter("node is not null").select("node", "n_shingles", "signature", F.transform(
        "signature", lambda x: (x.bitwiseAND(255) - 128).cast("tinyint")).alias("marks"))

    posts = own.select("node", F.explode("signature").alias("key"))
    common = posts.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    of_node = Window.partitionBy("node")
    ranked = posts.join(common, "key").select(
        "key", "node", F.row_number().over(of_node.orderBy("n", "key")).alias("rank"), F.count("*").over(of_node).alias("shared"))
    prefixes = stored(ranked.filter(f"rank <= shared - {LEAST_MATCHES - 1}").select("key", "node"), "signature-posts")
    buckets = shared_buckets(prefixes, "signature-buckets")
    candidates = texts.withColumnRenamed("id", "node")

    def confirm(pairs: DataFrame) -> DataFrame:
        # One byte of each coordinate is enough to count matches: none is missed, and few are added by chance.
        signs = own.select("node", "n_shingles", "marks")
        both = pairs.join(signs.toDF("a", "n_a", "m_a"), "a").join(signs.toDF("b", "n_b", "m_b"), "b")
        near = both.filter(
            (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & (F.size(F.filter(F.zip_with("m_a", "m_b", lambda x, y: x == y), lambda same: same)) >= LEAST_MATCHES))
        return similar_pairs(near.select("a", "b"), candidates, width, percent)

    groups = bucket_components(buckets, candidates, width, percent, confirm)
    labels = classes.select("shingle_set", "node").join(groups, "node", "left").select("shingle_set", F.coalesce("component", "node").alias("component"))
    # Blank texts have one set too, but no group; without a key they are spread like other hot keys.
    keyed = signed.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("shingle_set")).alias("shingle_set"))
    found = skew_safe_join(keyed, labels, "shingle_set", "left", spread_by=["id"])
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), component.isNull()).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=2)
