"""Token counts and piece ids against the tokenizer libraries on whole texts."""

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimcast.llm import piece_codec, token_counts

# Made up: odd texts with special strings, apostrophes, marks and no white space.
TEXTS = [
    None, "", " ", "The Cat's hat, isn't it?? 'tis,'s ''s x''s dogs', …,ok é,é ≠ a\xa0b\tc\nd  e",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "ÇA VA, İstanbul ΣΑΣ ﬁ 12.5% $$$ ###x", "word " * 3000, "x" * 5000, "日本語 テキスト。 ok",
]
SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture
def docs(spark):
    """An own column n_tokens clashes with an output name."""
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None)], SCHEMA)


def test_token_counts_equal_the_library(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        rows = token_counts.token_counts(docs, file.read(), limit=100).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100), text


def test_long_texts_count_alike_in_small_batches(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        counter = token_counts.PieceCounter(file.read())
    texts = [(t or "").encode() for t in TEXTS]
    whole = counter.count(texts)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 7)
    totals = [0] * len(texts)
    for rows, slabs in token_counts._balanced(texts):
        for row, n in zip(rows, counter.count(slabs), strict=True):
            totals[row] += n
    assert totals == whole


def test_pieces_equal_the_library_and_round_trip(docs):
    model = piece_codec.read_piece_model()
    encoded = piece_codec.encode_texts(docs, model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in encoded.collect():
        assert row.token_ids == library.encode(TEXTS[row.doc_id] or "")
        assert row.n_tokens == len(row.token_ids)
    for row in piece_codec.decode_texts(encoded, model).collect():
        assert row.text == library.decode(library.encode(TEXTS[row.doc_id] or ""))


def test_chunks_encode_like_the_whole_text(monkeypatch):
    codec = piece_codec.PieceCodec(piece_codec.read_piece_model())
    text = "Some words, and  more  words\nthat go on 12 3 a b c. " * 20
    whole = codec.encode([text])
    monkeypatch.setattr(piece_codec, "CHUNK_CHARS", 5)
    assert len(list(codec.chunks(text))) == 80
    assert codec.encode([text]) == whole


def test_empty_table(docs):
    none = docs.filter("doc_id < 0")
    assert piece_codec.encode_texts(none, piece_codec.read_piece_model()).count() == 0


def test_decoding_keeps_the_other_columns(spark):
    model = piece_codec.read_piece_model()
    ids = piece_codec.PieceCodec(model).encode(["two  words\n"])[0]
    rows = spark.createDataFrame([(1, ids, "old"), (None, [], "old"), (3, None, None)], "n int, token_ids array<int>, text string")
    assert [(r.n, r.text) for r in piece_codec.decode_texts(rows, model).collect()] == [(1, "two  words\n"), (None, ""), (3, "")]


def test_documents_come_back_from_their_pieces(spark, tmp_path):
    texts = [*TEXTS, None, "word " * 50_000]
    spark.createDataFrame([(n % 5 or None, t) for n, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = piece_codec.document_pieces(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and all(r.restored for r in rows)
