"""Exact repeated passages: every byte inside a long string that occurs elsewhere.

Suffixes are compared by sampled positions.  In each window of ``length`` bytes
the smallest hash of a shorter string marks an anchor, so two equal windows have
the same anchor at the same place, and anchors are about fifty bytes apart.
Anchors are grouped by Spark's own external sort.  Where the whole surroundings
of an anchor occur twice, all windows around it are repeats.  Only where
surroundings differ, at the ends of shared passages, are single windows matched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.byte_hash import prefix_sums, stretch_hashes
from claimcast.llm.tables import read_table, stored

SLAB = 4 << 20


def _slabs(text: bytes, length: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Parts of ``text`` with ``2 * length`` bytes more on both sides: own start and end within
    the part, the part's offset in the text, and its prefix sums."""
    for start in range(0, len(text), SLAB):
        end, low = min(start + SLAB, len(text)), max(0, start - 2 * length)
        part = np.frombuffer(text, np.uint8)[low:end + 2 * length]
        yield start - low, end - low, low, prefix_sums(part)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """Smallest (or largest) value of each run of ``width`` values, in linear time."""
    size = len(values)
    blocks = np.full(-(-size // width) * width, fill, np.uint64)
    blocks[:size] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:size - width + 1], ahead[width - 1:size])


def anchors(text: bytes, length: int, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of ``text``, hashes of the ``sample`` bytes there, and hashes of
    all that the windows around each one can cover."""
    reach = length - sample
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
    for start, end, low, sums in _slabs(text, length) if len(text) >= length else ():
        size = len(sums) - 1
        at = np.arange(size - sample + 1)
        grams = stretch_hashes(sums, at, at + sample)
        least = _sliding(grams, reach + 1, np.minimum, 2**64 - 1)
        padded = np.concatenate((np.zeros(reach, np.uint64), least, np.zeros(reach, np.uint64)))
        # An anchor is the least of some window, so the largest minimum around it is its own hash.
        chosen = np.flatnonzero(_sliding(padded, reach + 1, np.maximum, 0) == grams)
        chosen = chosen[(chosen >= start) & (chosen < end)]
        left, right = np.maximum(chosen - reach, 0), np.minimum(chosen + length, size)
        around = stretch_hashes(sums, left, right) + (chosen - left).astype(np.uint64)
        found.append((chosen + low, grams[chosen], around))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _find_anchors(docs: DataFrame, length: int, sample: int) -> DataFrame:
    """One row per anchor: id, at, gram, around."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                each = [anchors(t or b"", length, sample) for t in part.column(1).to_pylist()]
                rows = pa.array(np.repeat(np.arange(part.num_rows), [len(at) for at, _, _ in each]))
                at, gram, around = (np.concatenate(x).view(np.int64) for x in zip(*each, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), pa.array(at), pa.array(gram), pa.array(around)], names=["id", "at", "gram", "around"])

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, at bigint, gram bigint, around bigint")


def _window_hashes(docs: DataFrame, length: int, reach: int) -> DataFrame:
    """id, at, window: hashes of the windows around the anchors in ``open``, each once."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, places) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                text, places = text.as_py(), np.array(places.as_py(), np.int64)
                for start, end, low, sums in _slabs(text, length):
                    own = places[(places >= start + low - length) & (places < end + low + length)] - low
                    at = np.unique((own[:, None] - np.arange(reach + 1)).ravel())
                    at = at[(at >= start) & (at < end) & (at + length < len(sums))]
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(batch.column(0)[row], len(at)), pa.array(at + low),
                             pa.array(stretch_hashes(sums, at, at + length).view(np.int64))], names=["id", "at", "window"])

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, at bigint, window bigint")


def _remove(docs: DataFrame, length: int, reach: int) -> DataFrame:
    """Cut repeats out of each text, given whole surroundings (``whole``) and windows (``single``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, whole, single in zip(*batch.columns[1:], strict=True):
                text = text.as_py() or b""
                whole, single = (np.array(x.as_py() or [], np.int64) for x in (whole, single))
                starts = np.concatenate((np.maximum(whole - reach, 0), single))
                ends = np.minimum(np.concatenate((whole, single)) + length, len(text))
                depth = np.zeros(len(text) + 2, np.int32)
                np.add.at(depth, starts + 1, 1)
                np.add.at(depth, ends + 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                removed.append(int(np.count_nonzero(gone)))
                kept.append(np.frombuffer(text, np.uint8)[~gone[1:]].tobytes() if removed[-1] else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, kept), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                names=["id", "n_kept", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, n_kept bigint, n_removed bigint, "
                                "n_spans bigint, kept_sha256 string, kept binary")


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that several rows have."""
    return stored(rows.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").select(key), f"repeated-{key}s")


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts anywhere else too.

    Returns id, n_kept, n_removed, n_spans (maximal removed runs), kept_sha256 and kept, the
    remaining bytes.  Strings never cross texts and are judged on the input.  Null texts are
    empty; shorter texts stay whole.  Ids must be unique.
    """
    sample = length * 3 // 4
    reach = length - sample
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    # Most anchors and windows occur once.  They are hashed twice, first to count and then to
    # place those that repeat, which is cheaper than writing them all.
    grams = _repeated(_find_anchors(texts, length, sample), "gram")
    found = stored(_find_anchors(texts, length, sample).join(grams, "gram", "left_semi"), "shared-anchors")
    variants = found.groupBy("gram", "around").agg(F.count("*").alias("copies"), F.min(F.struct("id", "at")).alias("lead"))
    several = variants.groupBy("gram").agg(F.count("*").alias("variants")).filter("variants > 1").select("gram")
    variants = stored(variants.join(several.withColumn("open", F.lit(True)), "gram", "left"), "anchor-surroundings")
    whole = (found.join(variants.filter("copies > 1").select("gram", "around"), ["gram", "around"], "left_semi")
             .groupBy("id").agg(F.collect_list("at").alias("whole")))
    # One text of each kind of surroundings stands for all in matching windows.
    leads = stored(variants.filter("open").groupBy(F.col("lead.id").alias("id")).agg(F.collect_list("lead.at").alias("open")), "open-anchors")
    opened = stored(texts.join(leads, "id"), "open-texts")
    twice = _repeated(_window_hashes(opened, length, reach), "window")
    single = _window_hashes(opened, length, reach).join(twice, "window", "left_semi").groupBy("id").agg(F.collect_list("at").alias("single"))
    marked = texts.join(whole.join(single, "id", "full"), "id", "left").select("id", "text", "whole", "single")
    return _remove(marked, length, reach).withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that occur twice."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", (F.col("n_kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
