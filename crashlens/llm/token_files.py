"""Token ids of a corpus in packed blocks, written and read as a table of files.

The ids of all documents, in ascending order of their id, form one sequence.
It is cut into blocks of :data:`BLOCK` ids.  A block stores its smallest id,
the distances from it in as many bits as a wanted share of them needs, and the
few larger ids as exceptions (patched frame of reference):

=====================  =========================================
``uint32``             smallest id
``uint8, uint8``       bits per distance, unused
``uint16``             number of exceptions, k
``uint16[k]``          places of the exceptions
``uint32[k]``          their ids
``bits * BLOCK / 8``   the distances, most significant bit first
=====================  =========================================

Numbers are little-endian.  The last block of a row is filled up with zeros.

A row of the table holds the blocks of some consecutive documents: ``part`` and
``first`` (the place of its first id in that part), ``doc_ids``, ``lengths``,
``blocks`` and ``block_starts``, the byte at which each block begins, so that
one block can be read alone.  Parts are numbered in document order.  Spark
writes the rows as Parquet, so only files of finished tasks are ever seen.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.texts import slices

BLOCK = 1024
ROW_IDS = 1 << 20
CACHED_WORDS = 1 << 20
SLICE_BYTES = 16 << 20
SIGN = "\x00"
_HEADER = struct.Struct("<IBxH")


def pack_blocks(ids: np.ndarray, share: float = 0.9) -> tuple[bytes, np.ndarray]:
    """The blocks of ``ids`` and the byte at which each begins.

    ``share`` of a block's distances, at least, fit in its width.
    """
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    values = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint32)
    values.ravel()[:len(ids)] = ids
    low = values.min(axis=1)
    above = values - low[:, None]
    place = min(BLOCK - 1, int(np.ceil(share * BLOCK)) - 1)
    width = np.frexp(np.partition(above, place, axis=1)[:, place].astype(float))[1]
    large = above.astype(np.uint64) >> width[:, None].astype(np.uint64) > 0
    size = 2 if above.max() < 1 << 16 else 4
    bits = np.unpackbits(above.astype(f">u{size}").view(np.uint8).reshape(len(values), BLOCK, size), axis=2)
    blocks = []
    for i, w in enumerate(width.tolist()):
        at = np.flatnonzero(large[i])
        blocks.append(b"".join((_HEADER.pack(low[i], w, len(at)), at.astype("<u2").tobytes(),
                                values[i, at].astype("<u4").tobytes(), np.packbits(bits[i, :, 8 * size - w:]).tobytes())))
    return b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])])


def read_block(blocks: bytes, start: int) -> np.ndarray:
    """The :data:`BLOCK` ids of the block that begins at byte ``start``."""
    low, width, k = _HEADER.unpack_from(blocks, start)
    start += _HEADER.size
    at = np.frombuffer(blocks, "<u2", k, start)
    large = np.frombuffer(blocks, "<u4", k, start + 2 * k)
    bits = np.zeros((BLOCK, 32), np.uint8)
    packed = np.frombuffer(blocks, np.uint8, width * BLOCK // 8, start + 6 * k)
    bits[:, 32 - width:] = np.unpackbits(packed).reshape(BLOCK, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32) + np.uint32(low)
    ids[at] = large
    return ids


class WordEncoder:
    """Token ids of whole texts, by way of their words.

    The tokeniser must split at white space and drop it, and cut letters from
    signs, so that a word, and the comma or full stop behind it, are encoded
    alike wherever they stand.  Each different word is encoded once and remembered.
    """

    def __init__(self, tokenizer: str, end_id: int | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
        self.tokenizer, self.end = Tokenizer.from_str(tokenizer), [] if end_id is None else [end_id]
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.lengths = np.array(self.end, np.uint32), np.array([len(self.end)])  # row 0 is the end id

    def _learn(self, words: pa.Array) -> None:
        """Encode new words, many at once with a sign between them that has one id of its own."""
        texts = words.to_pylist()
        groups = [f" {SIGN} ".join(texts[i:i + 64]) + f" {SIGN}" for i in range(0, len(texts), 64)]
        ids = self._flat_ids(groups)
        ends = np.flatnonzero(ids == self._flat_ids([SIGN])[0])
        if len(ends) == len(texts):
            lengths, ids = np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)
        else:  # some word holds the sign
            found = [self._flat_ids([w]) for w in texts]
            lengths, ids = np.array([*map(len, found)]), np.concatenate(found)
        self.known = pa.concat_arrays([self.known, words])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])

    def _flat_ids(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and their numbers."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"(\pL)([.,]\s)", r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        words = pc.list_flatten(lists).dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=self.known)
        if place.null_count:
            first_new = len(self.known)
            self._learn(words.dictionary.filter(place.is_null()))
            place = place.to_numpy(zero_copy_only=False)
            place[np.isnan(place)] = np.arange(first_new, len(self.known))
        row = np.asarray(place).astype(np.int64) + 1
        ends = pc.cumulative_sum(pc.list_value_length(lists)).to_numpy()
        chosen = np.insert(row[words.indices.to_numpy()], ends, 0)
        counts = self.lengths[chosen]
        stops = np.cumsum(counts)
        first = (np.cumsum(self.lengths) - self.lengths)[chosen]
        ids = self.ids[np.arange(stops[-1]) + np.repeat(first - stops + counts, counts)]
        return ids, np.diff(stops[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int | None) -> WordEncoder:
    """The encoder of this worker process; the tasks that it runs share its words."""
    return WordEncoder(tokenizer, end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 1, share: float = 0.9,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode the whole texts of ``docs`` and write them to the new folder ``path``.

    ``tokenizer`` is the JSON of a tokenizer that :class:`WordEncoder` can use;
    no special tokens are added but ``end_id`` behind each document.  A null
    text is empty; a null id comes first; rows with equal ids come in the order
    of their texts' hashes.  An empty table gives an empty folder.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("version"), docs[text].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(shared.value, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in slices(batch, "text", SLICE_BYTES):
                ids, lengths = encoder.encode(some.column("text"))
                ends = np.cumsum(lengths)
                start = 0
                while start < len(ends):
                    before = ends[start - 1] if start else 0
                    stop = max(start + 1, int(np.searchsorted(ends, before + ROW_IDS, "right")))
                    blocks, block_starts = pack_blocks(ids[before:ends[stop - 1]], share)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                         pa.LargeListArray.from_arrays([0, stop - start], some.column("doc_id").slice(start, stop - start)).cast(
                             pa.list_(some.schema.field("doc_id").type)),
                         pa.array([lengths[start:stop]]), pa.array([block_starts]), pa.array([blocks])],
                        ["part", "first", "doc_ids", "lengths", "block_starts", "blocks"])
                    first += int(ends[stop - 1] - before)
                    start = stop

    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange(F.col("doc_id").asc_nulls_first(), "version").sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "version")
     .select("doc_id", "text")
     .mapInArrow(encode, f"part int, first long, doc_ids array<{kind}>, lengths array<long>, block_starts array<long>, blocks binary")
     .write.option("compression", "none").parquet(path))


def _part_starts(table: DataFrame) -> dict[int, int]:
    """The place of each part's first id in the whole sequence; one number per written part."""
    sizes = table.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    totals = sorted((r["part"], r["n"]) for r in sizes.groupBy("part").agg(F.sum("n").alias("n")).collect())
    return dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))


def read_tokens(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a written folder.

    ``start`` counts the ids of all documents before it.  With ``digest``, its
    result for the ids as unsigned 32-bit integers is returned as ``digest``
    in their place, so that they need not leave the task that reads them.
    """
    table = spark.read.parquet(path)
    starts = spark.sparkContext.broadcast(_part_starts(table))
    output, kind = ("digest", pa.int64()) if digest else ("ids", pa.list_(pa.int64()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, doc_ids, lengths, block_starts, blocks in zip(*batch.columns):
                blocks = blocks.as_py()
                ids = np.concatenate([np.zeros(0, np.uint32), *(read_block(blocks, b) for b in block_starts.values.to_pylist())])
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                found = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts.value[part.as_py()] + first.as_py() + ends - lengths), pa.array(lengths),
                     pa.array([digest(x) for x in found] if digest else found, kind)],
                    ["doc_id", "start", "n_tokens", output])

    doc_id = table.schema["doc_ids"].dataType.elementType.simpleString()
    result = f"{output} {'long' if digest else 'array<long>'}"
    return (table.select("part", "first", "doc_ids", "lengths", "block_starts", "blocks")
            .mapInArrow(decode, f"doc_id {doc_id}, start long, n_tokens long, {result}"))


def read_span(spark: SparkSession, path: str, start: int, count: int) -> DataFrame:
    """``place, id`` of ``count`` ids from place ``start`` of the whole sequence.

    Only the rows and blocks that hold some of them are read.
    """
    table = spark.read.parquet(path)
    starts = _part_starts(table)
    inside = [p for p, s in starts.items() if s < start + count]
    wanted = [p for i, p in enumerate(inside) if i + 1 == len(inside) or starts[inside[i + 1]] > start]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, block_starts, blocks, n in zip(*(c.to_pylist() for c in batch.columns)):
                base = starts[part] + first
                a, b = max(start - base, 0), min(start + count - base, n)
                if a < b:
                    ids = np.concatenate([read_block(blocks, s) for s in block_starts[a // BLOCK:-(-b // BLOCK)]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(a, b) + base), pa.array(ids[a % BLOCK:][:b - a].astype(np.int64))], ["place", "id"])

    n = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")
    return (table.where(F.col("part").isin(wanted)).select("part", "first", "block_starts", "blocks", n)
            .mapInArrow(decode, "place long, id long"))


def ids_crc32(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
