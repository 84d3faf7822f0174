"""Near duplicates, repeated passages and repeated paragraphs against brute force."""

import hashlib
import random
from collections import Counter

from claimcast.llm import link_groups
from claimcast.llm.near_duplicates import near_duplicate_groups
from claimcast.llm.paragraphs import repeated_blocks, repeated_paragraphs
from claimcast.llm.repeated_text import remove_repeats


def _documents(seed=3):
    """Made-up texts: unrelated ones, a group of edited copies of every degree, exact copies, odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = rng.choices(words, k=120)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(30)]
    for i in range(40):
        copy = list(base)
        for _ in range(i // 3):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0].upper(), None, "", " \n", "One", "one", "one two"]


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def test_groups_equal_all_pairs(spark):
    texts = _documents()
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    for width in (2, 5):
        sets = [_shingles(t, width) for t in texts]
        root = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(sets):
                for j in range(i):
                    if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                        root[i] = root[j] = min(root[i], root[j])
        found = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(docs, width).collect()}
        assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert near_duplicate_groups(docs.filter("doc_id < 0")).count() == 0


def test_removed_bytes_equal_all_windows(spark):
    rng = random.Random(5)
    base = "".join(rng.choices("abcdé ", k=700))
    texts = [base, base[100:500] + "x" + base[:90], "y" + base[90:130] + base[135:600], "ab" * 90, "ab" * 20, base[:39], None, "",
             "".join(rng.choices("abcd ", k=400)), base[300:340] + "--" + base[300:340], base]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, at int")
    data = [(t or "").encode() for t in texts]
    often = Counter(t[p:p + 40] for t in data for p in range(len(t) - 39))
    for row in remove_repeats(docs, length=40).collect():
        text = data[row.doc_id]
        gone = {q for p in range(len(text) - 39) if often[text[p:p + 40]] > 1 for q in range(p, p + 40)}
        kept = bytes(c for i, c in enumerate(text) if i not in gone)
        spans = sum(q - 1 not in gone for q in gone)
        assert (bytes(row.kept), row.n_removed, row.n_spans) == (kept, len(gone), spans), row.doc_id
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_paragraphs(spark):
    rng = random.Random(1)

    def line(n):
        return [f"v{rng.randrange(5000)}" for _ in range(n)]

    shared, short = line(80), line(12)
    edited = shared[:40] + ["new"] + shared[41:]
    texts = ["\n".join(map(" ".join, (line(30), shared, line(3)))), "\n".join(map(" ".join, (edited, line(40)))),
             " ".join(short), "x y\n" + " ".join(short).upper(), "x y", None, "", " ".join(line(50))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    rows = repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.paragraph, r.kept) for r in rows} == {(0, 1, True), (1, 0, False), (2, 0, True), (3, 1, False)}
    assert len({r.group_id for r in rows}) == 2


def test_passages_inside_different_lines(spark):
    rng = random.Random(2)

    def some(n):
        return [f"u{rng.randrange(5000)}" for _ in range(n)]

    shared, periodic, short = some(60), some(2) * 40, "Free to copy"
    texts = [" ".join(some(200) + shared + some(150)), " ".join(some(90) + shared[:30]) + "\n" + " ".join(shared[30:] + some(200)),
             " ".join(some(100) + periodic + some(90)), " ".join(some(170) + periodic + some(120)),
             f"{short}\n" + " ".join(some(30)), " ".join(some(30)) + f"\n{short}", None, ""]
    copied, verse = " ".join(some(100)), "\n".join(" ".join(some(4)) for _ in range(20))
    texts += [copied, copied, " ".join(some(70)) + f"\n{verse}\n" + " ".join(some(9)), f"{verse}\n" + " ".join(some(90))]
    rows = repeated_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {}
    for r in rows:
        words = " ".join((texts[r.doc_id] or "").split("\n")[r.paragraph:]).split()[r.first_word:][:r.n_words]
        found.setdefault((r.kind, r.group_id), []).append((r.kept, r.doc_id, tuple(words)))
    for group in found.values():
        assert len(group) > 1 and len({words for *_, words in group}) == 1
        assert [kept for kept, *_ in sorted(group, key=lambda g: g[1])].count(True) == 1
    # A short line that two texts share is no passage; many short lines in a row are one.
    places = {(r.kind, r.doc_id) for r in rows}
    assert places == {("segment", i) for i in (0, 1, 2, 3, 10, 11)} | {("line", i) for i in (8, 9)}
    assert sum(r.n_words for r in rows if r.doc_id == 1) >= 30
    assert repeated_blocks(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_id_never_lead_a_group(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "x y"), (None, "")], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicate_groups(docs).collect())
    assert found == [("4", "4", True), ("None", "4", False), ("None", "None", True), ("None", "None", True)]


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    """The same groups come out when every group counts as large and blocks are small."""
    texts = _documents(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(link_groups, "MOST_PAIRS", 0)
    monkeypatch.setattr(link_groups, "BLOCK", 3)
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == whole
