"""Token counts of whole texts, by a two-tier lookup of pre-tokens.

In a piece vocabulary without pieces that reach over a space, a text can be
cut before every space that follows another character: the parts, called
pre-tokens, are tokenised independently, and their lengths add up.  Most are
frequent, so their lengths come from memory:

* a compact table that Spark broadcasts: the vocabulary's own whole words,
  which are the frequent pre-tokens of one token each; its size is bounded by
  the vocabulary;
* a cache in each worker, filled by running the tokeniser on the misses.

Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

SPACE_MARK = "▁"
CACHE_ENTRIES = 400_000
_CUT = re.compile(f"(?<=[^ {SPACE_MARK}]) ")


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the vocabulary's whole words, without their space."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    words = {}
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if SPACE_MARK in piece.lstrip(SPACE_MARK):
            raise ValueError(f"piece {piece!r} reaches over a space; pre-tokens would not be independent")
        if piece.startswith(SPACE_MARK) and SPACE_MARK not in piece[1:] and len(piece) > 1:
            words[piece[1:]] = len(pieces.encode(piece[1:]))
    return words


class PreTokenCounter(dict):
    """Lengths of pre-tokens; a missing one is tokenised and remembered."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_ENTRIES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        length = len(self.pieces.encode(word))
        if len(word) <= 64:
            self[word] = length
        return length

    def count(self, text: str) -> int:
        """Number of tokens of ``text``, as the tokeniser gives them."""
        if "  " in text or SPACE_MARK in text or text[:1] == " " or text[-1:] == " ":
            parts = _CUT.split(text)
            trailing = len(parts) > 1 and parts[-1] == ""
            return sum(map(self.__getitem__, parts[:-1] if trailing else parts)) + trailing
        return sum(map(self.__getitem__, text.split(" "))) if text else 0


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with a column ``output``: the number of tokens of each whole text.

    ``model_path`` names a sentencepiece model file the caller can read; its
    bytes travel to the workers.  Counts have no begin or end token.  A null
    or empty text has 0 tokens; a column named ``output`` is replaced; rows,
    repeated ones too, are kept as they are.
    """
    with open(model_path, "rb") as fh:
        model = fh.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(model)))
    kept = docs.drop(output)
    schema = StructType([*kept.schema.fields, StructField(output, LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PreTokenCounter(*shared.value)
        for batch in batches:
            lengths = [counter.count(t.as_py() or "") for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int64())],
                                             [*batch.schema.names, output])

    return kept.mapInArrow(count, schema)
