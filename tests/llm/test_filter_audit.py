"""Filters in every order, against removing documents one filter after another."""

import re
from collections import Counter
from itertools import permutations

from claimcast.llm.filter_audit import FILTERS, document_failures, filter_orders, text_failures


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in zip("ABCD", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search(r"[#$%&*|]", text)), strict=True) if failed}


def _texts():
    long = " ".join(f"w{i}" for i in range(220))
    return [None, "", "a b", long, long, long.upper(), long + " #", "x " * 300, "x\xa0y " * 300 + "É", long + " |", "A B C & " * 90, long, "\t\n", long.title()]


def test_failures_and_copies(spark):
    texts = _texts()
    rows = [(i, t, None if i % 3 else "en", 1) for i, t in enumerate(texts)] + [(3, texts[3], "en", 1), (None, texts[3], "en", 1), (None, "only here", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failures int")
    found = Counter((r.id, r.part, r.failures) for r in document_failures(docs).collect())
    expected = Counter()
    for i, text, lang, _ in rows:
        copy = any(j is not None and (i is None or j < i) and (t or "") == (text or "") for j, t, *_ in rows)
        bits = sum(2 ** "ABCD".index(name) for name in _fails(text or "")) + 16 * copy
        expected[i, lang or "", bits] += 1
    assert found == expected
    assert document_failures(docs.filter("doc_id < 0")).count() == 0


def test_long_texts_are_read_in_stretches():
    words = [f"word{i}" for i in range(300_000)]
    text = " ".join(words)
    assert text_failures(text.encode()) == 0 and text_failures(f"{text} {text} {text}".encode()) == 2


def test_all_orders_equal_stepwise_removal(spark):
    docs = [(part, (i * 7 + len(part)) % 32, i % 3 == 0, i % 5 == 0) for part in ("", "en") for i in range(50 + len(part))]
    cells = Counter()
    for part, failures, good, toxic in docs:
        cells[part, failures] += 1
    table = [(part, failures, n, sum(d[2] for d in docs if d[:2] == (part, failures)), sum(d[3] for d in docs if d[:2] == (part, failures)))
             for (part, failures), n in cells.items()]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_orders(
        spark.createDataFrame(table, "part string, failures int, n long, good long, toxic long")).collect()}
    expected, shapley = {}, Counter()
    for part in ("", "en"):
        for order in map("".join, permutations(FILTERS)):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                bit = 2 ** FILTERS.index(name)
                failing = sum(d[1] & bit > 0 for d in docs if d[0] == part)
                gone = [d for d in left if d[1] & bit]
                left = [d for d in left if not d[1] & bit]
                shapley[part, name] += len(gone)
                expected[part, order, step] = [len(left), len(gone), failing - len(gone), sum(d[:2] == (part, bit) for d in docs),
                                               sum(d[2] for d in gone), sum(d[3] for d in gone)]
    assert found == {key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in expected.items()}
