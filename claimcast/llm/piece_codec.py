"""SentencePiece encoding and decoding of whole texts.

Long texts are cut into chunks that are encoded on their own, and their ids are
joined.  Cuts lie at safe borders only: a single space between two letters or
digits, since no piece of the vocabulary holds a space mark after another
character.  The codec checks this for each model.  The result equals encoding
the whole text at once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimcast.llm.tables import read_table

CHUNK_CHARS = 1 << 16
_BORDER = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
_workers: dict[bytes, PieceCodec] = {}


class PieceCodec:
    """Encodes and decodes with one SentencePiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.safe = (all("▁" not in p.lstrip("▁") for p in pieces)
                     and self.model.encode("ab ab") == 2 * self.model.encode("ab"))

    def chunks(self, text: str) -> Iterator[str]:
        """Parts of ``text`` around the safe borders; the space at a border is left out,
        since the model puts one before each text it encodes."""
        start = 0
        while self.safe and len(text) - start > CHUNK_CHARS and (border := _BORDER.search(text, start + CHUNK_CHARS)):
            yield text[start:border.start()]
            start = border.end()
        yield text[start:]

    def encode(self, texts: list[str]) -> list[list[int]]:
        cut = [(row, chunk) for row, text in enumerate(texts) for chunk in self.chunks(text)]
        out: list[list[int]] = [[] for _ in texts]
        for (row, _), ids in zip(cut, self.model.encode([c for _, c in cut], num_threads=1), strict=True):
            out[row].extend(ids)
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.model.decode(ids, num_threads=1)


def _codec(model: bytes) -> PieceCodec:
    key = hashlib.sha256(model).digest()
    return _workers.get(key) or _workers.setdefault(key, PieceCodec(model))


def _lists(column: pa.ListArray) -> list[list[int]]:
    """The lists of ``column``, null ones empty; much faster than converting each entry on its own."""
    entries = column.flatten().to_numpy(zero_copy_only=False).tolist()
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    return [entries[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every text: id, n_tokens, token_ids.

    Null and empty texts have no ids; repeated rows are each encoded; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = codec.encode([t or "" for t in batch.column(1).to_pylist()])
                sizes = np.array([len(i) for i in ids], np.int64)
                lists = pa.ListArray.from_arrays(
                    np.cumsum([0, *sizes]).astype(np.int32), np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes), lists],
                    names=[id_column, "n_tokens", "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(
        encode, f"`{id_column}` {kind}, n_tokens bigint, token_ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes, ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text of its piece ids as ``text_column``, which replaces a column of that name.

    Null and empty lists give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.drop(text_column)
    place, names = rows.columns.index(ids_column), [*rows.columns, text_column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = codec.decode(_lists(batch.column(place)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(text_column, StringType())]))


def read_piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The byte-fallback piece model of the tokenizer folder (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether decoding them gives the text back (null: empty)."""
    model = read_piece_model()
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    # The digest travels with the id, so that no join is needed to compare the texts.
    encoded = encode_texts(docs.withColumn("doc_id", F.struct("doc_id", digest.alias("digest"))), model)
    return decode_texts(encoded, model).select(
        "doc_id.doc_id", "n_tokens", "token_ids", (digest == F.col("doc_id.digest")).alias("restored"))
