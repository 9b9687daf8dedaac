"""Rearranging texts so that a model learns to fill in a missing middle.

A text is a run of units, by default its lines.  One match of ``(unit)*`` keeps
the end of every repetition: their number and both cuts come from that list.
The cuts and the form are drawn from a hash of the document's id, so reruns
agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from crashlens.llm.texts import slices

LINES = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class Marks:
    """The marks before prefix, suffix and middle; none may overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        if len(set(marks)) < 3 or not all(marks) or any(a[0] in b[1:] for a in marks for b in marks):
            raise ValueError("marks must differ, and none may hold the first character of one further on")


def rearrange(text: str, doc_id, whole: regex.Pattern, marks: Marks = Marks(), percent: int = 100,
              suffix_first: int = 50, seed: int = 7) -> tuple[str, int, str, int | None, int | None]:
    """The rearranged text, its number of units and form, and the characters of prefix and middle.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, because it is empty, holds a mark or wasn't
    drawn.  ``whole`` is a pattern of one group, the repeated unit.
    """
    found = whole.fullmatch(text)
    if found is None:
        raise ValueError("the units do not cover the text")
    ends = [0, *found.ends(1)] if text else [0]
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= percent or any(m in text for m in (marks.prefix, marks.suffix, marks.middle)):
        return text, n, "plain", None, None
    start, stop = sorted((ends[draws[0] % (n + 1)], ends[draws[1] % (n + 1)]))
    prefix, middle, suffix = marks.prefix + text[:start], marks.middle + text[start:stop], marks.suffix + text[stop:]
    if draws[3] % 100 < suffix_first:
        return suffix + prefix + middle, n, "spm", start, stop - start
    return prefix + suffix + middle, n, "psm", start, stop - start


def restore(text: str, form: str, marks: Marks = Marks()) -> str:
    """The original of a rearranged text."""
    if form == "plain":
        return text
    first, second = (marks.prefix, marks.suffix) if form == "psm" else (marks.suffix, marks.prefix)
    one, _, rest = text.removeprefix(first).partition(second)
    two, _, middle = rest.partition(marks.middle)
    return one + middle + two if form == "psm" else two + middle + one


def fill_in_middle(docs: DataFrame, unit: str = LINES, marks: Marks = Marks(), percent: int = 100,
                   suffix_first: int = 50, seed: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` rearranged, and ``n_units, form, prefix_chars, middle_chars``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these
    with the suffix first.  Characters are code points; they are null where the
    form is ``plain``.  A null text becomes an empty one; a null id is drawn
    like an empty one; rows with equal ids have equal draws.  Columns of these names are replaced.
    """
    added = StructType([StructField("n_units", LongType()), StructField("form", StringType()),
                        StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())])
    kept = docs.drop(*added.names)
    ids = docs.select(docs[doc_id]).schema[0].name

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = regex.compile(f"({unit})*")
        for batch in batches:
            for part in slices(batch, text):
                found = [rearrange(t or "", i, whole, marks, percent, suffix_first, seed)
                         for t, i in zip(part.column(text).to_pylist(), part.column(ids).to_pylist())]
                columns = list(zip(*found))
                new = {text: pa.array(columns[0], pa.string()), "form": pa.array(columns[2], pa.string())} | {
                    name: pa.array(c, pa.int64()) for name, c in zip(
                        ("n_units", "prefix_chars", "middle_chars"), (columns[1], *columns[3:]))}
                names = [*part.schema.names, *added.names]
                yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in names], names)

    return kept.mapInArrow(cut, StructType([*kept.schema.fields, *added.fields]))


def restore_texts(docs: DataFrame, marks: Marks = Marks(), text: str = "text", form: str = "form") -> DataFrame:
    """``docs`` with the original of every text that :func:`fill_in_middle` rearranged."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = [restore(t, f, marks) for t, f in zip(part.column(text).to_pylist(), part.column(form).to_pylist())]
                yield part.set_column(part.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return docs.mapInArrow(join, docs.schema)
