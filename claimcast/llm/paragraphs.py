"""Repeated paragraphs: near copies of text blocks across and within documents.

Paragraphs with equal shingle sets are one class.  Longer classes get MinHash
bands tuned for high recall; classes that collide in a band are confirmed by
exact Jaccard similarity, and removals follow connected components.  A short
paragraph can't differ by one word and stay similar enough, so it needs no band.
Passages inside otherwise different lines, or across short ones, are found by
segments.  These are cut where the words themselves say so and compared by a
64-bit hash of their words.  A few repeated words prove nothing, and neither does
a customary short line; only a long run of repeated segments is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.llm.byte_hash import balanced, mix, sequence_hashes, shingle_sets, word_hashes
from claimcast.llm.link_groups import bucket_components, shared_buckets
from claimcast.llm.near_duplicates import similar_pairs
from claimcast.llm.tables import read_table, stored
from claimcast.operators.skew import skew_safe_join

SHINGLE = 5
# A pair of similarity 0.8 misses all bands with a probability of (1 - 0.8**3)**12 = 0.0002.
BANDS, ROWS = 12, 3
# Unequal sets of similarity 0.8 have a union of five shingles at least.
LEAST_BANDED = 4
# Segments have more words than this, and about twice as many on average.
REACH = 6
# The most frequent blocks are joined in parts.
MOST_HOT = 1000
_FACTORS = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    mins = (shingles[:, None] * _FACTORS).min(0).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + mins[:, row])
    return keys.view(np.int64)


def banded_paragraphs(docs: DataFrame, least_words: int) -> DataFrame:
    """id, paragraph (line number from 0), n_words, node (hash of the shingle set), bands."""
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").lower() for t in batch.column(1).to_pylist()]
            for part in balanced([len(t) for t in texts], 1 << 20):
                lines = [(row, n, line) for row in range(part.start, part.stop) for n, line in enumerate(texts[row].split(b"\n"))]
                kept = [(row, n, words, s) for (row, n, _), (words, s) in
                        zip(lines, shingle_sets([line for *_, line in lines], SHINGLE), strict=True) if words >= least_words]
                if not kept:
                    continue
                rows, numbers, words, sets = zip(*kept, strict=True)
                keys = [_band_keys(s) if len(s) >= LEAST_BANDED else np.empty(0, np.int64) for s in sets]
                nodes = [int(mix(s.sum(keepdims=True) + mix(mix(s) ^ np.uint64(len(s))).sum(keepdims=True)).view(np.int64)[0]) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(words, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.ListArray.from_arrays(np.cumsum([0] + [len(k) for k in keys]).astype(np.int32), np.concatenate(keys))],
                    names=["id", "paragraph", "n_words", "node", "bands"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        band, f"id {docs.schema['id'].dataType.simpleString()}, paragraph int, n_words bigint, node bigint, bands array<bigint>")


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cut texts where a word pair has the least hash of its surroundings.

    Equal passages are so cut at equal places, wherever their lines begin and end.  Returns
    for each segment its text, first and last line, first word within the line and within the
    text, number of words and hash.
    """
    data, starts, words, borders = word_hashes(texts)
    sizes = np.diff(borders)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    pairs = mix(words * np.uint64(3) + np.roll(words, -1))
    pairs[borders[1:][sizes > 0] - 1] = 2**64 - 1
    # Texts are set apart, so that none has a part in another's borders.
    places = np.arange(len(words)) + REACH * (text_of + 1)
    spread = np.full(len(words) + REACH * (len(texts) + 1), 2**64 - 1, np.uint64)
    spread[places] = pairs
    cut = np.ones(len(words), bool)
    for step in range(1, REACH + 1):
        cut &= (pairs < spread[places - step]) & (pairs <= spread[places + step])
    cut[borders[:-1][sizes > 0]] = True
    # Repetitive stretches have no single least pair; they are cut at even distances.
    at = np.arange(len(words))
    cut = (at - np.maximum.accumulate(np.where(cut, at, 0))) % (4 * REACH) == 0
    first = np.flatnonzero(cut)
    end = np.append(first[1:], len(words))[:len(first)]
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    text_line = np.cumsum([0] + [t.count(b"\n") + 1 for t in texts])[text_of]
    return (text_of[first], (line - text_line)[first], (line - text_line)[end - 1],
            first - np.searchsorted(line, line[first]), first - borders[text_of[first]], end - first, sequence_hashes(words, first, end).view(np.int64))


def repeated_paragraphs(docs: DataFrame, least_words: int = 10, percent: int = 80,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per paragraph that has a near copy: id, paragraph, n_words, group_id, kept.

    Paragraphs are lines of at least ``least_words`` words; shorter ones repeat by chance.
    They are linked when their five-word shingle sets have a Jaccard similarity of ``percent``
    or more.  ``kept`` marks the first paragraph of each group, by id and line; the others are
    to be removed.  Null and empty texts have no paragraphs.  Ids must be unique.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = stored(banded_paragraphs(texts, least_words), "paragraph-bands")
    classes = lines.groupBy("node").agg(F.min(F.struct("id", "paragraph")).alias("first"), F.count("*").alias("copies"))
    buckets = shared_buckets(lines.dropDuplicates(["node"]).select("node", F.explode("bands").alias("key")), "paragraph-buckets")
    places = classes.join(buckets.select("node").distinct(), "node", "left_semi").select(
        "node", F.col("first.id").alias("id"), F.col("first.paragraph").alias("paragraph"))
    candidates = stored(texts.join(places.groupBy("id").agg(F.collect_list(F.struct("node", "paragraph")).alias("places")), "id")
                        .select(F.split("text", "\n").alias("lines"), F.explode("places").alias("place"))
                        .select("place.node", F.get("lines", F.col("place.paragraph")).alias("text")), "paragraph-texts")
    groups = bucket_components(buckets, candidates, SHINGLE, percent, lambda pairs: similar_pairs(pairs, candidates, SHINGLE, percent))

    grouped = classes.join(groups, "node", "left").select("node", "first", "copies", F.coalesce("component", "node").alias("group_id"))
    firsts = grouped.groupBy("group_id").agg(F.min("first").alias("kept"), F.sum("copies").alias("n")).filter("n > 1")
    known = stored(grouped.join(firsts, "group_id").select("node", "group_id", "kept", "copies"), "paragraph-groups")
    # One line may stand in a large part of all documents.
    hot = known.orderBy(F.desc("copies")).limit(MOST_HOT).select("node")
    return skew_safe_join(lines.drop("bands"), known.drop("copies"), "node", "inner", spread_by=["id", "paragraph"], hot=hot).select(
        F.col("id").alias(id_column), "paragraph", "n_words", "group_id",
        ((F.col("id") == F.col("kept.id")) & (F.col("paragraph") == F.col("kept.paragraph"))).alias("kept"))


def _placed_segments(docs: DataFrame) -> DataFrame:
    """id, paragraph, last_paragraph, first_word, at, n_words and group_id (hash) of all segments of ``docs`` (id, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").lower() for t in batch.column(1).to_pylist()]
            for part in balanced([len(t) for t in texts], 1 << 20):
                rows, *columns = segments(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + part.start)), *(pa.array(c) for c in columns)],
                    names=["id", "paragraph", "last_paragraph", "first_word", "at", "n_words", "group_id"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        cut, f"id {docs.schema['id'].dataType.simpleString()}, paragraph bigint, last_paragraph bigint, first_word bigint, at bigint, "
             "n_words bigint, group_id bigint")


def repeated_blocks(docs: DataFrame, least_run: int = 25, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Repeated lines of ``least_run`` words or more, and repeated passages of that length in what is left.

    Returns id, paragraph (line where the block begins), n_words, group_id, kept, kind and
    first_word (within the line).  ``line`` rows are those of ``repeated_paragraphs``.
    ``segment`` rows are parts of lines or across lines that occur again word for word, and
    stand in a run of such segments with ``least_run`` words in all; an edit only loses the
    segment that holds it.  Segments of lines to be removed are left out, so the kept one of a
    group stays in its text.  Null and empty texts have no blocks.  Ids must be unique.
    """
    lines = stored(repeated_paragraphs(docs, least_run, id_column=id_column, text_column=text_column)
                   .withColumnRenamed(id_column, "id"), "repeated-lines")
    removed = lines.filter("not kept").groupBy("id").agg(F.collect_set("paragraph").alias("removed"))
    placed = _placed_segments(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    # Segments are cut twice, which is cheaper than writing the many that occur once.
    counts = stored(placed.groupBy("group_id").agg(F.count("*").alias("n")).filter("n > 1"), "segment-counts")
    hot = counts.orderBy(F.desc("n")).limit(MOST_HOT).select("group_id")
    again = stored(skew_safe_join(placed, counts.select("group_id"), "group_id", "left_semi", spread_by=["id", "at"], hot=hot), "repeated-segments")
    left = again.join(removed, "id", "left").filter(
        "removed is null or not (array_contains(removed, int(paragraph)) and array_contains(removed, int(last_paragraph)))").drop("removed")

    in_text = Window.partitionBy("id").orderBy("at")
    opens = F.when(F.lag(F.col("at") + F.col("n_words")).over(in_text) == F.col("at"), 0).otherwise(1)
    runs = left.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_text))
    long = stored(runs.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("id", "run"))).filter(F.col("run_words") >= least_run)
                  .drop("opens", "run", "run_words"), "repeated-runs")

    place = F.struct("id", "paragraph", "first_word")
    firsts = stored(long.groupBy("group_id").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1"), "repeated-passages")
    hot = firsts.orderBy(F.desc("n")).limit(MOST_HOT).select("group_id")
    passages = skew_safe_join(long, firsts.drop("n"), "group_id", "inner", spread_by=["id", "at"], hot=hot).select(
        "id", F.col("paragraph").cast("int"), "n_words", "group_id", (place == F.col("first")).alias("kept"),
        F.lit("segment").alias("kind"), "first_word")
    return (lines.withColumns({"kind": F.lit("line"), "first_word": F.lit(0).cast("bigint")})
            .unionByName(passages).withColumnRenamed("id", id_column))


def document_paragraph_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines and passages of 25 words or more in all documents."""
    return repeated_blocks(read_table(spark, data_dir, "documents"))
