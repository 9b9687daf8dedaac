"""Near-duplicate vectors by cosine, compared in tiles along principal axes.

The vectors of one label are rotated so that the axes with the largest
variance come first, and cut into tiles of bounded size, ordered along the
first axis.  For two tiles the products of the leading coordinates are summed
first; the product of what remains is at most the product of the suffix norms.
A pair of tiles ends as soon as no pair of vectors can reach the threshold, and
few remaining pairs are finished one by one, in double precision.  Neighbouring tiles
form blocks, and two blocks are compared in one task, so a tile travels once for each
block that it meets, not for each tile.  Blocks that lie too far apart on the first
axis are never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.components import components
from crashlens.llm.staging import staged

TILE_ROWS = 1024
BLOCK_TILES = 8
LEADING = 16
SLACK = 1e-5


def principal_axes(vectors: DataFrame, size: int, most: int = 20_000) -> np.ndarray:
    """Orthonormal axes of ``vector`` rows of ``size`` parts, by falling variance.

    They are fitted on a sample: the ``most`` rows with the smallest hashes, or fewer where those exceed 16 MB.
    Other axes would only make the comparison slower, not change its result.
    """
    rows = vectors.orderBy("node").limit(max(1, min(most, (2 << 20) // size))).select("vector").collect()
    unit = _units(np.array([r["vector"] for r in rows], float).reshape(-1, size))
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def compare_tiles(a: np.ndarray, b: np.ndarray, threshold: float, leading: int = LEADING) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` of unit vectors in rotated coordinates whose cosine may
    reach ``threshold``: none that does is missed."""
    size, done = a.shape[1], 0
    sums = np.zeros((len(a), len(b)))
    while done < size:
        stop = min(size, done + leading)
        sums += a[:, done:stop] @ b[:, done:stop].T
        done = stop
        rest = np.outer(np.linalg.norm(a[:, done:], axis=1), np.linalg.norm(b[:, done:], axis=1))
        open_pairs = np.nonzero(sums + rest >= threshold - SLACK)
        if len(open_pairs[0]) * 8 <= sums.size:
            break
    return open_pairs


def near_vectors(vectors: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label", tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors link when their labels are equal and not null and their cosine
    reaches ``threshold``.  A vector that is null, zero or holds null or
    non-finite parts links with nothing, nor do vectors of different sizes.
    ``n_links`` counts directly linked rows, ``component_id`` is the smallest
    id that links lead to, ``kept`` marks the row that has this id.  Equal
    vectors of a label are compared once, whatever their number.
    """
    v = F.transform(vectors[embedding], lambda x: x.cast("double"))
    sound = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[label].alias("label"),
                          F.when(F.coalesce(sound, F.lit(False)) & vectors[label].isNotNull(), v).alias("vector"))
    known = rows.where("vector is not null")
    groups = staged(known.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                    .withColumn("node", F.xxhash64("label", "vector")), "vectors")
    sizes = groups.select(F.size("vector").alias("size")).distinct()
    found = [_links(groups.where(F.size("vector") == r["size"]), r["size"], threshold, tile_rows) for r in sizes.collect()]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = staged(links, "vector-links")
    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (groups.join(classes, "node", "left").join(counted, "node", "left")
              .select("node", "first", "copies", F.coalesce("component", "node").alias("class"),
                      F.coalesce("links", F.lit(0)).alias("links")))
    smallest = groups.groupBy("class").agg(F.min("first").alias("component_id"))
    result = staged(groups.join(smallest, "class").select(
        F.col("node").alias("of"), (F.col("links") + F.col("copies") - 1).cast("long").alias("n_links"), "component_id"),
        "vector-classes")
    node = F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))
    joined = rows.select("vec_id", node.alias("node")).join(result, F.col("node") == F.col("of"), "left")
    component = F.coalesce("component_id", "vec_id").cast("long")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _pack(groups: DataFrame, axes, tile_rows: int) -> DataFrame:
    """One row per tile: neighbours along the first axis, with their vectors."""
    total = groups.count()

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _units(np.array(batch.column("vector").to_pylist(), float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("node"), batch.column("copies"), pa.array(unit @ axes.value[:, 0]),
                 pa.array([v.tobytes() for v in unit], pa.binary())], ["label", "node", "copies", "lead", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_pylist()
            changes = [i for i in range(1, len(labels)) if labels[i] != labels[i - 1]]
            for start, end in zip([0, *changes], [*changes, len(labels)]):
                for i in range(start, end, tile_rows):
                    part = batch.slice(i, min(end - i, tile_rows))
                    leads, nodes = part.column("lead").to_numpy(), part.column("node").to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [part.column("label").slice(0, 1), pa.array(nodes[:1]), pa.array([leads.min()]), pa.array([leads.max()]),
                         pa.array([nodes.tobytes()]), pa.array([part.column("copies").to_numpy().tobytes()]),
                         pa.array([b"".join(part.column("vector").to_pylist())])],
                        ["label", "tile", "low", "high", "nodes", "copies", "vectors"])

    label = f"label {groups.schema['label'].dataType.simpleString()}"
    return (groups.select("label", "node", "copies", "vector")
            .mapInArrow(lead, f"{label}, node long, copies long, lead double, vector binary")
            .repartitionByRange(max(1, total // (2 * tile_rows)), "label", "lead", "node")
            .sortWithinPartitions("label", "lead", "node")
            .mapInArrow(pack, f"{label}, tile long, low double, high double, nodes binary, copies binary, vectors binary"))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _roots(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` items the smallest item that the pairs tie it to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def _links(groups: DataFrame, size: int, threshold: float, tile_rows: int) -> DataFrame:
    """``node, links, root``: per pair of blocks, the linked rows of a vector and
    one vector of its class; at most one row for each vector of the two blocks."""
    axes = groups.sparkSession.sparkContext.broadcast(principal_axes(groups, size))
    tiles = staged(_pack(groups, axes, tile_rows), "tiles")
    order = Window.partitionBy("label").orderBy("low", "tile")
    places = staged(tiles.select("label", "tile", "low", "high", F.floor((F.row_number().over(order) - 1) / BLOCK_TILES).alias("block")), "blocks")
    blocks = places.groupBy("label", "block").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    blocks = staged(blocks, "block-places")
    a, b = (blocks.select("label", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high"))) for side in "ab")
    # Unit vectors with this cosine are at most so far apart, on any axis too.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    pairs = (a.join(b, "label").where("block_a <= block_b").where(F.col("low_b") - F.col("high_a") <= reach)
             .where(F.col("low_a") - F.col("high_b") <= reach)
             .select(F.xxhash64("label", "block_a", "block_b").alias("pair"), "label", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block")))
    met = (pairs.join(places, ["label", "block"]).select("pair", "block", "low", "high", F.col("tile").alias("of"))
           .join(tiles.select("tile", "nodes", "copies", "vectors"), F.col("of") == F.col("tile")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, met = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                of, block, low, high, nodes, copies, vectors = (c[row].as_py() for c in batch.columns)
                if of != pair and met:
                    yield _compare_blocks(met, threshold, reach)
                    met = []
                pair, nodes = of, np.frombuffer(nodes, np.int64)
                vectors = np.frombuffer(vectors, float).reshape(len(nodes), -1)
                met.append((block, low, high, nodes, np.frombuffer(copies, np.int64), vectors, vectors @ axes.value))
        if met:
            yield _compare_blocks(met, threshold, reach)

    return (met.select("pair", "block", "low", "high", "nodes", "copies", "vectors").repartition("pair")
            .sortWithinPartitions("pair", "block", "low").mapInArrow(compare, "node long, links long, root long"))


def _compare_blocks(tiles: list[tuple], threshold: float, reach: float) -> pa.RecordBatch:
    """The links of one block with another, or within one block if all tiles are of it."""
    nodes, starts = np.concatenate([t[3] for t in tiles]), np.cumsum([0, *(len(t[3]) for t in tiles)])
    links, tied = np.zeros(len(nodes), np.int64), []
    one_block = tiles[0][0] == tiles[-1][0]
    for x, (block_a, low_a, high_a, _, copies_a, u, rotated_u) in enumerate(tiles):
        for y, (block_b, low_b, high_b, _, copies_b, v, rotated_v) in enumerate(tiles[x:], x):
            if (block_a == block_b) != one_block or low_b - high_a > reach or low_a - high_b > reach:
                continue
            i, j = compare_tiles(rotated_u, rotated_v, threshold)
            near = np.einsum("ij,ij->i", u[i], v[j]) >= threshold if len(i) * 8 <= len(u) * len(v) else (u @ v.T)[i, j] >= threshold
            if x == y:
                near &= i < j
            i, j = i[near], j[near]
            links[starts[x]:starts[x + 1]] += np.bincount(i, copies_b[j], len(u)).astype(np.int64)
            links[starts[y]:starts[y + 1]] += np.bincount(j, copies_a[i], len(v)).astype(np.int64)
            if len(i):
                # Of very many links between two tiles only those that tie their classes are kept.
                both = len(u) + len(v)
                root = _roots(i, j + len(u), both)
                place = np.concatenate([np.arange(len(u)) + starts[x], np.arange(len(v)) + starts[y]])
                tied.append(np.stack([place, place[root]])[:, root != np.arange(both)])
    ties = np.concatenate(tied, axis=1) if tied else np.zeros((2, 0), np.int64)
    root, linked = _roots(*ties, len(nodes)), links > 0
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[root[linked]])],
                                      ["node", "links", "root"])
