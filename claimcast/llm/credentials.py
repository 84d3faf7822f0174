"""Secret scan: credentials in texts, with their exact places.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Opaque tokens, which look random but carry no label, are found too.  How many
repositories and owners hold the same value tells a widely copied example from
one owner's own credential, for finds of every kind.  Everything runs as DataFrame functions, and
only documents that hold a candidate at all are searched for places.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.contamination import shingle_sets
from claimcast.llm.link_groups import connected_components, shared_buckets
from claimcast.llm.tables import read_table, stored

# Near copies of similarity 0.8 share one of the bands with a probability of 0.995.
BANDS, ROWS = 10, 4
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


@dataclass(frozen=True)
class Kind:
    """A pattern; ``group`` holds the secret, of at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Letters of both cases and digits in one string, as in generated keys.
OPAQUE = Kind(
    "opaque", r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}", 0, 20)
# Words, capitals and numbers in a name are long; a random key changes between them every other character.
RUNS = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
KINDS = (*BASE, OPAQUE)
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}|(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20}"


# Lists are worked through in stretches of this many entries, since each step copies what it has so far.
STRETCH = 200


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not again wherever ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _stretches(items: Column) -> Column:
    def cut(found: Column) -> Column:
        last = F.ceil(F.size(found) / STRETCH).cast("int") - 1
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.slice(found, i * STRETCH + 1, F.lit(STRETCH))))

    return _once(items, cut)


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each number the sum, or other ``join``, of all numbers before it; 0 for the first."""
    zero = F.lit(0).cast("long")

    def running(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda known, x: F.array_append(known, join(F.element_at(known, -1), x)))

    def located(parts: Column) -> Column:
        starts = running(F.transform(parts, lambda part: F.aggregate(part, zero, join)), zero)
        return F.flatten(F.transform(F.arrays_zip(parts.alias("part"), F.slice(starts, F.lit(1), F.size(parts)).alias("start")), lambda z: F.slice(
            running(z["part"], z["start"]), F.lit(1), F.size(z["part"]))))

    return F.coalesce(_once(_stretches(values), located), F.array().cast("array<bigint>"))


def find_spans(text: Column, rank: int, kind: Kind) -> Column:
    """All matches of a pattern, leftmost first, with start and end in code points.

    The parts between matches, from splitting by the same pattern, give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    gaps = F.split(text, kind.pattern, -1)
    found = F.arrays_zip(matches.alias("whole"), values.alias("value"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"))

    def place(parts: Column) -> Column:
        begins = _before(F.transform(parts, lambda p: (F.length(p["gap"]) + F.length(p["whole"])).cast("long")), lambda a, b: a + b)
        return F.transform(F.arrays_zip(parts.alias("part"), begins.alias("begin")), lambda z: F.struct(
            (z["begin"] + F.length(z["part"]["gap"])).alias("start"), F.lit(rank).alias("rank"),
            (z["begin"] + F.length(z["part"]["gap"]) + F.length(z["part"]["whole"])).alias("end"), F.lit(kind.name).alias("kind"), z["part"]["value"].alias("value")))

    return F.filter(_once(found, place), lambda s: F.length(s["value"]) >= kind.least)


def random_keys(text: Column) -> Column:
    """Opaque tokens that change between words, capitals and numbers as often as random keys do."""
    return F.filter(find_spans(text, len(BASE), OPAQUE), lambda s: 3 * F.regexp_count(s["value"], F.lit(RUNS)) >= F.length(s["value"]))


def blank_out(text: Column, spans: Column) -> Column:
    """``text`` with the secret of each span replaced by ``[kind]``, at its own place only.

    The secret is the end of its span.  Where secrets overlap, the first one names them all.
    """
    secrets = F.sort_array(F.transform(spans, lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(found: Column) -> Column:
        ends = _before(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        apart = F.filter(F.transform(F.arrays_zip(found.alias("secret"), ends.alias("done")), lambda z: F.struct(
            z["done"].alias("done"), z["secret"]["start"].alias("start"), z["secret"]["kind"].alias("kind"))), lambda z: z["start"] >= z["done"])

        def piece(part: Column) -> Column:
            # Cut out the stretch first, so that no place is counted from the start of a long text.
            begin = part[0]["done"]
            stretch = F.substring(text, (begin + 1).cast("int"), (F.element_at(part, -1)["start"] - begin).cast("int"))
            return _once(stretch, lambda t: F.array_join(F.transform(part, lambda z: F.concat(
                F.substring(t, (z["done"] - begin + 1).cast("int"), (z["start"] - z["done"]).cast("int")), F.lit("["), z["kind"], F.lit("]"))), ""))

        rest = F.substring(text, (F.array_max(F.transform(found, lambda s: s["end"])) + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(F.transform(_stretches(apart), piece), ""), rest)

    return _once(secrets, cut)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, in order of start, then kind."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _copy_groups(texts: DataFrame) -> DataFrame:
    """node and component of the rows of ``texts`` (id, text) that are near copies of others."""
    def least(band: Column, row: int, shingles: Column) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band, F.lit(row))))

    sets = shingle_sets(texts).filter(F.size("shingles") > 0)
    keys = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, *(least(band, row, F.col("shingles")) for row in range(ROWS))))
    buckets = shared_buckets(sets.select(F.col("id").alias("node"), F.explode(keys).alias("key")), "copy-buckets")
    return connected_components(buckets.filter("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")))


def widely_copied(finds: DataFrame, texts: DataFrame, most_owners: int, most_repositories: int) -> DataFrame:
    """Keys of ``finds`` (id, copy, key, owner, repository) with more owners and more repositories.

    ``copy`` is a hash of the whole text.  Of each group of equal or nearly equal texts only
    one counts, since a copied document says nothing about the value in it.
    """
    first = F.min(F.struct("repository", "owner", "id")).alias("first")
    once = stored(finds.groupBy("key", "copy").agg(first).select("key", "copy", "first.*"), "secret-owners")

    def spread(places: DataFrame) -> DataFrame:
        owners = places.select("key", "owner").distinct().groupBy("key").count().filter(F.col("count") > most_owners)
        repositories = places.select("key", "repository").distinct().groupBy("key").count().filter(F.col("count") > most_repositories)
        return owners.select("key").join(repositories.select("key"), "key")

    wide = stored(once.join(spread(once), "key"), "spread-secrets")
    if wide.isEmpty():
        return wide.select("key")
    holders = wide.groupBy("copy").agg(F.min("id").alias("id"))
    # Written first, since Spark would else compute the shingles of all texts before the join.
    groups = _copy_groups(stored(texts.join(holders, "id").select(F.col("copy").alias("id"), "text"), "holder-texts"))
    grouped = wide.join(groups.withColumnRenamed("node", "copy"), "copy", "left").withColumn("group", F.coalesce("component", "copy"))
    return stored(spread(grouped.groupBy("key", "group").agg(first).select("key", "first.*")), "example-secrets")


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 repository_column: str = "doc_id", owner_column: str = "source",
                 most_owners: int = 10, most_repositories: int = 10) -> DataFrame:
    """One row per document: id, base, added, examples and live (arrays of spans).

    ``base`` holds the fixed patterns' finds, whatever their verdict.  ``added`` holds opaque tokens, except
    examples: values that more than ``most_owners`` owners and ``most_repositories``
    repositories have in texts that aren't copies of each other.  ``examples`` holds the
    examples among the finds of all kinds, and ``live`` all others.  Null and empty texts hold none; a null owner counts as
    one owner.  Ids must be unique for rows to get their own spans.
    """
    text = F.col("text")
    named = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.col(repository_column).cast("string").alias("repository"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"))
    nothing = F.array().cast(SPANS)
    scanned = named.withColumn("any", text.rlike(ANY))
    base = F.flatten(F.array(*(find_spans(text, i, k) for i, k in enumerate(BASE))))
    found = stored(scanned.select(
        "id", "repository", "owner", F.xxhash64("text").alias("copy"), F.when(F.col("any"), base).otherwise(nothing).alias("base"),
        F.when(F.col("any"), random_keys(text)).otherwise(nothing).alias("opaque")), "secret-spans")

    finds = F.concat("base", "opaque")
    one = found.filter(F.size(finds) > 0).select("id", "copy", "repository", "owner", F.explode(finds).alias("span"))
    one = one.withColumn("key", F.sha2(F.col("span.value").cast("binary"), 256))
    examples = widely_copied(one, named.select("id", "text"), most_owners, most_repositories)
    judged = one.join(examples.withColumn("example", F.lit(True)), "key", "left")
    verdicts = judged.groupBy("id").agg(*(F.sort_array(F.collect_list(F.when(chosen, F.col("span")))).alias(name) for name, chosen in (
        ("examples", F.col("example")), ("live", F.col("example").isNull()))))
    live, examples = (F.coalesce(name, nothing).alias(name) for name in ("live", "examples"))
    return found.join(verdicts, "id", "left").select(
        F.col("id").alias(id_column), "base", F.filter(live, lambda s: s["kind"] == OPAQUE.name).alias("added"), examples, live)


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with every live secret replaced by ``[kind]`` where it was found; examples stay.

    Equal text elsewhere is left alone.  Ids must be unique; other columns may have any name.
    """
    found = secret_spans(docs, id_column, text_column, **options)
    live = found.select(F.col(id_column), F.col("live").alias("spans")).filter(F.size("spans") > 0)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.alias("d").join(live.alias("l"), F.col(f"d.row.{id_column}") == F.col(f"l.{id_column}"), "left")
    old = F.col(f"d.row.{text_column}")
    clean = F.when(F.col("l.spans").isNull(), old).otherwise(blank_out(old, F.col("l.spans")))
    return joined.select(*(clean.alias(c) if c == text_column else F.col(f"d.row.{c}").alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in all documents, and which are live or examples."""
    spans = secret_spans(read_table(spark, data_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id", *(number(k.name) for k in BASE),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("base", "added")).alias("spans"),
        _listed(F.col("live")).alias("live"), _listed(F.col("examples")).alias("examples"))
