"""Toxicity lexicon on made-up insults, and held-out accuracy on the labelled table."""

import os

import pytest

from claimcast.llm.toxicity import Lexicon, document_toxicity, fold, learn_lexicon, toxicity_scores


def test_folding():
    assert fold("An 1D10T, a\xa0b") == " an  idiot  a  b "
    assert fold("іdіоt") == fold("idiot") and fold("") == fold(" ?! ") == ""


def test_lexicon_with_exceptions(spark):
    """All texts are made up; 'zorg' is the insult, and 'zorg engine' is a harmless machine."""
    fill = [" ".join(f"w{(i * 13 + k * 7) % 90}" for k in range(30)) for i in range(60)]
    rows = [(f"{t} you zorg", 1) for t in fill[:30]] + [(t, 0) for t in fill[30:]] + [(f"{t} a zorg engine", 0) for t in fill[56:]]
    rows += [(None, 1), ("", 0)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"), least_ratio=4)
    assert lexicon.weights[" zorg"] > 1 and lexicon.weights[" zorg  engine "] == 0
    texts = ["what a Z0RG you are", "the zorg engine runs", None, "", "w1 w2 w3", "zorg " * 100_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, lexicon).collect()}
    assert [scores[i] >= 0.5 for i in range(6)] == [True, False, False, False, False, True]
    assert scores[1] == scores[2] == scores[3]
    assert toxicity_scores(docs.filter("doc_id < 0"), lexicon).count() == 0


def test_without_toxic_labels_all_score_low(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    assert learn_lexicon(empty) == Lexicon()
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    assert toxicity_scores(docs, Lexicon()).first().score < 0.5


@pytest.fixture
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_accuracy(spark, larger_dir):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    judged = document_toxicity(spark, larger_dir).filter("held_out").join(labels, "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] >= 0.9 * (right[1, 1] + right[1, 0]) and right[0, 0] >= 0.98 * (right[0, 0] + right.get((0, 1), 0))
