"""Token counts per document, without keeping any token.

A text is cut into pieces at boundaries that no token can cross: white space,
and the border between an ASCII letter or digit and ASCII punctuation.  Pieces
repeat a lot, so each batch encodes only pieces not met before in this worker
and adds up their lengths.  Batches are balanced by bytes, and long texts
stretch over several batches, so memory doesn't depend on text length.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.tables import read_table

BATCH_BYTES = 4 << 20
MOST_CACHED = 1_000_000

_WORD = rb"0-9A-Za-z\x80-\xff"
_MARKS = rb"!-&(-/:-@\[-`{-~"
# A piece starts with a letter and ends with an ASCII letter or digit, or is a run
# of punctuation before one; all else keeps its whole run of non-space characters,
# because an apostrophe or a non-ASCII mark may join what stands beside it.
_PIECE = re.compile(
    rb"[" + _WORD + rb"][" + _WORD + rb"']*+(?<=[0-9A-Za-z])"
    rb"|[" + _MARKS + rb"]++(?=[0-9A-Za-z\s]|\Z)|\S+")
_SPACE = re.compile(rb"\s")
_workers: dict[bytes, PieceCounter] = {}


class PieceCounter:
    """Counts tokens with one tokenizer and remembers the counts of pieces."""

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Lower-casing first gives more repeats where the tokenizer ignores case anyway.
        self.folds = self._ids("Ab") == self._ids("ab") and self._ids("AB") == self._ids("ab")
        self.cuts_marks = self._ids("ab,ab") == [*self._ids("ab"), *self._ids(","), *self._ids("ab")]
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.counts: dict[bytes, int] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pieces(self, text: bytes) -> list[bytes]:
        if not self.cuts_marks or any(s in text for s in self.special):
            return text.split()
        return _PIECE.findall(text.lower() if self.folds else text)

    def count(self, texts: list[bytes]) -> list[int]:
        cut = [self.pieces(t) for t in texts]
        if len(self.counts) > MOST_CACHED:
            self.counts.clear()
        new = list({p for pieces in cut for p in pieces if p not in self.counts})
        encoded = self.tokenizer.encode_batch_fast(
            [p.decode("utf-8", "replace") for p in new], add_special_tokens=False)
        self.counts.update(zip(new, map(len, encoded), strict=True))
        return [sum(map(self.counts.__getitem__, pieces)) for pieces in cut]


def _slabs(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in runs of about ``size`` bytes that end at white space."""
    start = 0
    while len(text) - start > size:
        space = _SPACE.search(text, start + size)
        if not space:
            break
        yield text[start:space.end()]
        start = space.end()
    yield text[start:]


def _balanced(texts: Iterable[bytes | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Batches of (row numbers, slabs) of about BATCH_BYTES each."""
    rows: list[int] = []
    slabs: list[bytes] = []
    held = 0
    for row, text in enumerate(texts):
        for slab in _slabs(text or b"", BATCH_BYTES):
            rows.append(row)
            slabs.append(slab)
            held += len(slab)
            if held >= BATCH_BYTES:
                yield rows, slabs
                rows, slabs, held = [], [], 0
    if rows:
        yield rows, slabs


def token_counts(docs: DataFrame, tokenizer_json: bytes, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: id, n_bytes, n_tokens, over_limit (n_tokens > limit).

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose tokens never span
    white space.  Counts are those of encoding the whole text without added special
    tokens.  Null and empty texts have 0 bytes and 0 tokens; repeated rows are each
    counted; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(model.value).digest()
        counter = _workers.get(key) or _workers.setdefault(key, PieceCounter(model.value))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            totals = [0] * len(texts)
            for rows, slabs in _balanced(texts):
                for row, n in zip(rows, counter.count(slabs), strict=True):
                    totals[row] += n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t or b"") for t in texts], pa.int64()),
                 pa.array(totals, pa.int64())], names=[id_column, "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(id_column, F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(count, f"`{id_column}` {kind}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the lower-casing word-end BPE vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), "rb") as file:
        return token_counts(read_table(spark, data_dir, "documents"), file.read())
