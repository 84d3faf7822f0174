"""Benchmark contamination: which documents contain which test items.

A short item inside a long document has a tiny resemblance to the whole, so the
search is for containment.  Each item keeps a MinHash sketch, the shingles with
the smallest hashes.  Any shingle of a contained item is in the document too, so
the share of the sketch that a document holds estimates the share of the item.
Items are partitioned by size: small ones keep all their shingles, large ones a
fixed number, and each partition has the least number of matches that loses
practically no item.  Candidates are then verified on all shingles.  Everything
runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.tables import read_table, stored

SHINGLE = 5
SKETCH = 16
MISS = 1e-5


# Scripts written without spaces; each of their characters is a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+"


def _word_hashes(rows: DataFrame) -> DataFrame:
    """id and words: hashes of the words of ``text``.  Letters and digits count, case doesn't."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col("text"), F.lit(""))), F.lit(WORD), F.lit(0))
    return rows.select("id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def _shingles(width: int) -> Column:
    """Hashes of all runs of ``width`` words.

    They come from zipped shifts of the word hashes, not from lookups by position, so the cost
    stays linear when Spark moves a filter below this step and repeats the expression there.
    """
    shifts = [F.slice("words", F.lit(i + 1), F.greatest(F.size("words") - (width - 1), F.lit(0))) for i in range(width)]
    return F.transform(F.arrays_zip(*(s.alias(f"w{i}") for i, s in enumerate(shifts))), lambda z: F.xxhash64(z))


def shingle_sets(rows: DataFrame, widths: Sequence[int] = (SHINGLE,)) -> DataFrame:
    """id and shingles: hashes of the distinct shingles of ``text`` of all ``widths``; shorter texts have none."""
    return _word_hashes(rows).select("id", F.array_distinct(F.concat(*map(_shingles, widths))).alias("shingles"))


def item_shingles(items: DataFrame) -> DataFrame:
    """id, n_words and shingles of five words; an item of fewer words is one shingle."""
    size = F.size("words")
    whole = F.coalesce(*(F.when(size == width, _shingles(width)) for width in range(1, SHINGLE)), _shingles(SHINGLE))
    return _word_hashes(items).select("id", size.alias("n_words"), F.array_distinct(whole).alias("shingles"))


def least_matches(share: float, drawn: int = SKETCH, miss: float = MISS) -> int:
    """The largest number of sketch matches that an item contained to ``share`` falls short of
    with a probability under ``miss``."""
    below = 0.0
    for n in range(drawn + 1):
        below += comb(drawn, n) * share**n * (1 - share)**(drawn - n)
        if below >= miss:
            return max(n, 1)
    return drawn


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of document and item with at least ``share`` of the item's shingles in the document.

    Returns id, item id, n_words and n_shingles (of the item), n_found and containment.  Items
    under five words are searched as a whole; those of one or two words may occur by chance, as
    ``n_words`` tells.  Null and empty texts contain nothing and are contained in nothing.
    Repeated ids give one row per pair.
    """
    item_sets = stored(
        item_shingles(items.select(F.col(item_column).alias("id"), F.col(item_text).alias("text")))
        .select(F.col("id").alias("item"), "n_words", F.col("shingles").alias("item_set"), F.size("shingles").alias("n_shingles")),
        "item-shingles").filter("n_shingles > 0")
    # At most five widths; documents need short shingles only if an item is that short.
    widths = sorted(row[0] for row in item_sets.select(F.least("n_words", F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    small = F.col("n_shingles") <= SKETCH
    # Written first, so that Spark broadcasts the sketches if they are small, and only then.
    sketches = stored(item_sets.select(
        "item", F.when(small, F.ceil(F.col("n_shingles") * share - 1e-9)).otherwise(least_matches(share)).cast("int").alias("need"),
        F.explode(F.slice(F.sort_array("item_set"), 1, SKETCH)).alias("shingle")), "item-sketches")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    posted = shingle_sets(texts, widths).select("id", F.explode_outer("shingles").alias("shingle"))
    candidates = stored(
        posted.join(sketches, "shingle").groupBy("id", "item", "need").agg(F.count("*").alias("n"))
        .filter("n >= need").select("id", "item").distinct(), "contained-candidates")

    again = shingle_sets(texts.join(candidates.select("id").distinct(), "id", "left_semi"), widths)
    found = (again.join(candidates, "id").join(item_sets, "item")
             .withColumn("n_found", F.size(F.array_intersect("item_set", "shingles")))
             .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
             .filter(F.col("containment") >= share - 1e-9))
    return found.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column)).agg(
        F.max("n_words").alias("n_words"), F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"), F.max("containment").alias("containment"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark table."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
