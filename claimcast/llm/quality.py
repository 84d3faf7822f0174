"""Quality rules per document, and verdicts per host.

Each document is measured by rules on words, symbols and repeats.  Failures are
then counted per host.  A host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, so that a host with few
documents isn't judged by chance.  Hosts whose shrunk rate is too high lose all
their documents.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.tables import read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def text_measures(docs: DataFrame, text_column: str, *keep: str) -> DataFrame:
    """Columns ``keep`` plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are runs of non-space characters.  ``n_repeat_words`` counts the words inside
    three-word windows that the text holds more than once, the first one included.  It
    comes from sorting the windows' hashes, so its cost follows the text's length.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select(
        *keep, text.alias("_text"), lines.alias("_lines"),
        F.array_remove(F.split(text, SPACE), "").alias("_words"))
    hashed = words.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.octet_length("_text") - F.octet_length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))

    def window(first: Column, at: Column) -> Column:
        rest = [F.get("_hashes", at + i) for i in range(1, WINDOW)]
        return F.struct(F.xxhash64(first, *rest).alias("hash"), at.alias("at"))

    whole = F.slice(F.transform("_hashes", window), F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))
    ordered = hashed.withColumn("_windows", F.sort_array(whole))

    def repeated(x: Column, i: Column) -> Column:
        before, after = F.get("_windows", i - 1)["hash"], F.get("_windows", i + 1)["hash"]
        return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_windows", repeated), lambda x: x["at"]))
    found = ordered.withColumn("_starts", starts)
    # A repeated window covers the words up to the next one's start, WINDOW at most.
    covered = F.transform("_starts", lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - x, F.lit(WINDOW))))
    return found.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"))


def host_verdicts(documents: DataFrame, most_failures: float) -> DataFrame:
    """One row per host: host, n_docs, n_failed, failure_rate (shrunk), host_kept.

    The beta prior has the mean and the variance of the hosts' rates beyond what chance
    gives (method of moments).  Hosts that differ no more than by chance share the mean.
    """
    hosts = documents.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.count("*").alias("n"),
        F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n_docs")).alias("inverse"))
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("spread") - chance * F.col("inverse"), chance * 1e-4)
    prior = prior.select("mean", F.when(chance > 0, F.greatest(chance / beyond - 1, F.lit(1.0))).otherwise(1.0).alias("weight"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return (hosts.join(F.broadcast(prior))  # one row
            .select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"),
                    (shrunk <= most_failures).alias("host_kept")))


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     host_column: str = "source", least_words: int = 50, most_repeated: float = 0.5,
                     most_failures: float = 0.8) -> DataFrame:
    """Measures and verdict of every document.

    Returns id, the measures, base_failed (fewer than ``least_words`` words, or over
    ``most_repeated`` of them repeated), failure_rate of the host, and kept: neither the
    document nor its host failed.  Null and empty texts have no words and fail.  A null host
    is a host of its own.  Repeated rows count each time.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    measured = text_measures(named, "text", "id", "host")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = stored(measured.withColumn("failed", failed), "quality-measures")
    hosts = host_verdicts(judged, most_failures).withColumnRenamed("host", "of")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), (~F.col("failed") & F.col("host_kept")).alias("kept"), "failure_rate")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts of all documents; ``source`` names the host."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
