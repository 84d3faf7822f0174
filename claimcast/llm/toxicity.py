"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, letters of other scripts that look Latin, and digits
that stand for letters.  Words and word stems that are far more common in texts
labelled toxic become the lexicon.  Harmless phrases around such words become
exceptions: they are longer entries of weight zero, and the longest entry wins.
One Aho-Corasick pass finds all entries; the weights found per hundred words give
the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.byte_hash import balanced
from claimcast.llm.tables import read_table, stored

LEAST_STEM, LONGEST_STEM = 4, 12
# Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters.
LOOK_ALIKES = str.maketrans(
    "авеіјкмнорсѕтухԁԛԝαβεικνορτυχ" + "0134578@$",
    "abeijkmhopcstyxdqwabeikvoptux" + "oieastbas")
_OTHER = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Folded words, each with a space of its own on both sides, so that entries can ask for word borders."""
    words = _OTHER.sub(" ", text.lower().translate(LOOK_ALIKES)).split()
    return f" {'  '.join(words)} " if words else ""


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded entries, and the line that turns their density into log odds."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -2.0
    slope: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        if self.weights:
            found.make_automaton()
        return found


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Log of the weight found per hundred words; 0 if nothing is found."""
    if not folded or not len(automaton):
        return 0.0
    return log1p(100 * sum(weight for _, weight in automaton.iter_long(folded)) / (folded.count("  ") + 1))


def stems(folded: str) -> set[str]:
    """All words of a text and their beginnings."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(LEAST_STEM, min(len(w), LONGEST_STEM) + 1)}


def _tallies(sample: DataFrame, features: Callable[[str], Iterable[str]]) -> DataFrame:
    """feature, toxic, clean: in how many texts of each label ``features`` finds it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in balanced([len(t) for t in texts], 1 << 20):
                toxic, clean = Counter(), Counter()
                for text, label in zip(texts[part], batch.column(1)[part].to_pylist(), strict=True):
                    (toxic if label else clean).update(features(fold(text)))
                keys = list(toxic.keys() | clean.keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), pa.array([toxic[k] for k in keys], pa.int64()), pa.array([clean[k] for k in keys], pa.int64())],
                    names=["feature", "toxic", "clean"])

    counted = sample.select("text", "toxic").mapInArrow(count, "feature string, toxic bigint, clean bigint")
    return counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _logistic(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Bias and slope of the log odds over ``x``, by Newton's method with a small penalty."""
    design, line = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(60):
        chance = 1 / (1 + np.exp(-design @ line))
        gradient = design.T @ (toxic - (toxic + clean) * chance) - 0.1 * line
        curvature = (design * ((toxic + clean) * chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        line += np.clip(np.linalg.solve(curvature, gradient), -3, 3)
    return float(line[0]), float(line[1])


def learn_lexicon(labelled: DataFrame, least_texts: int = 3, least_ratio: float = 15, most_entries: int = 100_000) -> Lexicon:
    """Lexicon from texts with labels (text, toxic).

    An entry stands in ``least_texts`` toxic texts or more and is at least ``least_ratio`` times
    as common in them as in clean ones.  Equal texts count once.  Without toxic texts the
    lexicon is empty, and every text scores low.
    """
    sample = stored(labelled.filter("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    sizes = sample.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in sizes if bool(r["toxic"]) == label) + 1 for label in (True, False))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    chosen = (_tallies(sample, stems).filter(F.col("toxic") >= least_texts).withColumn("odds", odds).filter(F.col("odds") > log(least_ratio))
              .orderBy(F.desc(F.col("toxic") * F.col("odds")), "feature").limit(most_entries))
    weights = {row["feature"]: row["odds"] for row in chosen.collect()}
    if not weights:
        return Lexicon()

    words = Lexicon(weights).automaton()

    def phrases(folded: str) -> set[str]:
        found = folded.split()
        hits = [i for i, w in enumerate(found) if any(True for _ in words.iter_long(f" {w} "))]
        return {f" {found[i]}  {found[i + 1]} " for hit in hits for i in (hit - 1, hit) if 0 <= i < len(found) - 1}

    harmless = _tallies(sample, phrases).filter((F.col("clean") >= least_texts) & (odds < 0)).orderBy(F.desc("clean"), "feature")
    weights |= {row["feature"]: 0.0 for row in harmless.limit(most_entries).collect()}
    entries = Lexicon(weights).automaton()
    line = _tallies(sample, lambda folded: [f"{density(folded, entries):.2f}"]).collect()
    x, with_label, without = (np.array([float(row[i]) for row in line] + [start]) for i, start in ((0, 0.0), (1, 0.0), (2, 1.0)))
    return Lexicon(weights, *_logistic(x, with_label, without))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and score, from 0 to 1.

    Whole texts are read.  Null and empty texts score as texts without a find.  Repeated rows
    are each scored; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = lexicon.automaton()
        for batch in batches:
            found = (density(fold(text.as_py() or ""), entries) for text in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([1 / (1 + exp(-lexicon.bias - lexicon.slope * x)) for x in found], pa.float64())],
                names=[id_column, "score"])

    return docs.select(id_column, text_column).mapInArrow(
        score, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str, most_labels: int = 50_000) -> DataFrame:
    """Toxicity of all documents, learned from labels of four fifths of them.

    The lexicon is fitted on at most ``most_labels`` labelled documents, drawn by a hash of
    their ids.  ``held_out`` marks the fifth that is never learned from.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    labels = (read_table(spark, data_dir, "labels").filter("toxic is not null").filter(~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(stored(labels, "toxicity-labels"), "doc_id"))
    scores = toxicity_scores(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
