"""Stages of the corpus pipeline on rows with null and repeated ids."""

import random

from corpus_pipeline import keep_good, keep_one_copy, replace_secrets


def test_rows_with_null_and_repeated_ids(spark):
    """The password is made up for the test."""
    rng = random.Random(8)
    one, two, three = (" ".join(f"w{rng.randrange(9000)}" for _ in range(80)) + " password=only-mine-42" for _ in range(3))
    rows = [(7, one, "s"), (7, one, "s"), (7, two, "s"), (None, three, "s"), (None, one, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    good = keep_good(spark, docs, "")
    assert good.count() == 5
    clean = sorted(r.text for r in replace_secrets(spark, good, "").collect())
    assert clean == sorted(t.replace("only-mine-42", "[assign]") for _, t, _ in rows)
    left = keep_one_copy(spark, good, "").collect()
    assert {(r.doc_id, r.text) for r in left} == {(7, one), (7, two), (None, three)} and len(left) == 3
