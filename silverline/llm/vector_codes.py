"""Compress vectors to short codes: product quantisation with codebooks trained on all vectors.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry of its position's codebook.  Training moves every entry to the
mean of the parts it owns, several times.

Most of that work is saved by metric trees over the parts.  Blocks of vectors
are stored once, each with one tree per part position: balls of parts that know
their centre, radius, sum and count.  They are built middle-out (the anchors
hierarchy): about sqrt(n) anchors share out the parts, are merged upwards and
split further downwards.  In each round a ball inherits the list of entries
that may be nearest to some part of the ball above it and strikes out those
that cannot be.  When one entry is left, the ball's sum and count go to it and
no part is looked at.  All results are exact: parts are whole numbers, and
balls give up an entry only by a margin wider than any rounding error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import aggregate_for_join
from ..session import stored

SCALE = 4096
# Beyond this, scaled components are cut off, so that sums of squares fit in a long.
LIMIT = 1 << 27
BLOCK_ROWS = 4096
LEAF_ROWS = 48

_ARRAYS = {"points": np.int64, "place": np.int64, "spans": np.int64, "centres": np.float64, "radii": np.float64, "sums": np.int64}
_BLOCK_SCHEMA = "ids array<long>, labels array<string>, " + ", ".join(f"{name} binary" for name in _ARRAYS)


class Forest(NamedTuple):
    """The trees of a block's part positions, laid end to end.

    ``points`` holds every part, in tree order, and ``place`` the vector it
    belongs to.  A ball covers points ``spans[:, 0]`` up to ``spans[:, 1]``; its
    two children are balls ``spans[:, 2]`` and ``spans[:, 3]`` (-1: none) and its
    part position is ``spans[:, 4]``.  The first balls are the trees' roots.
    """

    points: np.ndarray
    place: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray


def _anchors(points: np.ndarray) -> np.ndarray:
    """Share out points among about sqrt(n) anchors; returns each point's anchor."""
    owner = np.zeros(len(points), np.int64)
    pivots = points[:1]
    distance = np.sqrt(((points - pivots[0]) ** 2).sum(1))
    for anchor in range(1, int(np.sqrt(len(points))) + 1):
        furthest = int(distance.argmax())
        if distance[furthest] == 0:
            break
        pivot = points[furthest]
        # A point nearer to its anchor than half the way to the new one cannot change hands.
        half = np.sqrt(((pivots - pivot) ** 2).sum(1)) / 2
        open_points = np.flatnonzero(distance > half[owner])
        new = np.sqrt(((points[open_points] - pivot) ** 2).sum(1))
        nearer = new < distance[open_points]
        moved = open_points[nearer]
        owner[moved], distance[moved] = anchor, new[nearer]
        pivots = np.vstack([pivots, pivot])
    return owner


def _merge_order(centres: np.ndarray, radii: np.ndarray) -> list[tuple[int, int]]:
    """Merge balls pairwise, smallest joint ball first; new balls are numbered on from the given ones."""
    n = len(radii)
    names = list(range(n))
    centres, radii = centres.copy(), radii.copy()
    gap = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2)) + radii[:, None] + radii[None]
    np.fill_diagonal(gap, np.inf)
    merges = []
    for new in range(n, 2 * n - 1):
        a, b = divmod(int(gap.argmin()), n)
        merges.append((names[a], names[b]))
        names[a] = new
        radii[a] = gap[a, b] / 2
        centres[a] = (centres[a] + centres[b]) / 2
        gap[b], gap[:, b] = np.inf, np.inf
        row = np.sqrt(((centres - centres[a]) ** 2).sum(1)) + radii + radii[a]
        gap[a] = np.where(np.isinf(gap[a]), np.inf, row)
        gap[:, a] = gap[a]
    return merges


def _split(points: np.ndarray) -> tuple | np.ndarray:
    """A tree of nested pairs over point numbers; leaves are arrays of them."""
    todo: list = []

    def grow(numbers: np.ndarray) -> tuple | np.ndarray:
        if len(numbers) <= LEAF_ROWS:
            return numbers
        owner = _anchors(points[numbers])
        order = np.argsort(owner, kind="stable")
        groups = np.split(numbers[order], np.flatnonzero(np.diff(owner[order])) + 1)
        if len(groups) == 1:
            return numbers
        balls = [points[g].mean(0) for g in groups]
        radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, balls, strict=True)])
        made: list = [[g] for g in groups]
        todo.extend(made)
        for a, b in _merge_order(np.array(balls), radii):
            made.append((made[a], made[b]))
        return made[-1]

    root = grow(np.arange(len(points)))
    # Groups are one-element lists, filled with their own tree in turn.
    while todo:
        group = todo.pop()
        group[0] = grow(group[0])
    return root


def plant(vectors: np.ndarray, parts: int) -> Forest:
    """Build the trees of a block of whole-numbered vectors, one per part position."""
    n, width = len(vectors), vectors.shape[1] // parts
    spans, places = [[0, 0, -1, -1, part] for part in range(parts)], []
    filled = 0
    for part in range(parts):
        points = vectors[:, part * width : (part + 1) * width].astype(np.float64)
        stack = [(_split(points), part)]
        while stack:
            tree, ball = stack.pop()
            while isinstance(tree, list):
                tree = tree[0]
            if isinstance(tree, tuple):
                left, right = len(spans), len(spans) + 1
                spans[ball][2:4] = left, right
                spans += [[0, 0, -1, -1, part], [0, 0, -1, -1, part]]
                stack += [(tree[1], right), (tree[0], left)]
            else:
                places.append(tree)
                spans[ball][:2] = filled, filled + len(tree)
                filled += len(tree)
    # Children have higher numbers than their parent, so this covers them first.
    for ball in range(len(spans) - 1, -1, -1):
        if spans[ball][2] >= 0:
            spans[ball][:2] = spans[spans[ball][2]][0], spans[spans[ball][3]][1]
    balls, place = np.array(spans, np.int64), np.concatenate(places)
    part_of = np.repeat(np.arange(parts), n)
    points = vectors.reshape(n, parts, width)[place, part_of]
    running = np.vstack([np.zeros((1, width), np.int64), np.cumsum(points, 0)])
    sums = running[balls[:, 1]] - running[balls[:, 0]]
    centres = sums / (balls[:, 1] - balls[:, 0])[:, None]
    radii = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(1).max()) for (a, b), c in zip(balls[:, :2], centres, strict=True)])
    return Forest(points, place, balls, centres, radii, sums)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every point to its own list of entries."""
    return ((points[:, None] - entries) ** 2).sum(2)


def owners(forest: Forest, codebooks: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Who owns what: (balls, their entries) for whole balls, then single points and their entries."""
    between = np.sqrt(_squares(codebooks.reshape(-1, codebooks.shape[2]).astype(np.float64), np.repeat(codebooks, codebooks.shape[1], 0)))
    between = between.reshape(codebooks.shape[0], codebooks.shape[1], -1)
    balls = np.arange(len(codebooks))
    listed = np.ones((len(balls), codebooks.shape[1]), bool)
    whole, loose, lists = [], [], []
    while len(balls):
        part = forest.spans[balls, 4]
        far = np.where(listed, _squares(forest.centres[balls], codebooks[part].astype(np.float64)), np.inf)
        best = far.argmin(1)
        nearest = far[np.arange(len(balls)), best][:, None]
        # An entry is out when the whole ball lies on the best entry's side of the plane between the two.
        reach = 2 * forest.radii[balls][:, None] * between[part, best]
        margin = 1e-6 * (1 + reach + nearest)
        listed = listed & ~(np.where(listed, far, 0) - nearest > reach + margin)
        owned = listed.sum(1) == 1
        whole.append((balls[owned], best[owned]))
        balls, listed = balls[~owned], listed[~owned]
        leaf = forest.spans[balls, 2] < 0
        loose.append(balls[leaf])
        lists.append(listed[leaf])
        # The balls below inherit the list.
        balls = forest.spans[balls[~leaf], 2:4].reshape(-1)
        listed = np.repeat(listed[~leaf], 2, 0)
    leaves, lists = np.concatenate(loose), np.concatenate(lists)
    sizes = forest.spans[leaves, 1] - forest.spans[leaves, 0]
    points = np.repeat(forest.spans[leaves, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    part = np.repeat(forest.spans[leaves, 4], sizes)
    squares = np.where(np.repeat(lists, sizes, 0), _squares(forest.points[points], codebooks[part]), np.iinfo(np.int64).max)
    return whole, points, squares.argmin(1)


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Forest]]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            arrays = {name: np.frombuffer(getattr(row, name), kind) for name, kind in _ARRAYS.items()}
            spans = arrays["spans"].reshape(-1, 5)
            width = len(arrays["sums"]) // len(spans)
            shaped = {name: arrays[name].reshape(-1, width) for name in ("points", "centres", "sums")}
            yield row, Forest(**(arrays | shaped | {"spans": spans}))


def _plant_blocks(parts: int):
    def plant_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[first : first + BLOCK_ROWS]
                vectors = np.floor(np.stack(rows["vector"].to_numpy()).astype(np.float64) * SCALE)
                forest = plant(np.clip(vectors, -LIMIT, LIMIT).astype(np.int64), parts)
                packed = {name: [getattr(forest, name).tobytes()] for name in _ARRAYS}
                yield pd.DataFrame({"ids": [rows["vec_id"].to_numpy()], "labels": [rows["label"].to_numpy()]} | packed)

    return plant_all


def _add_up(codebooks: np.ndarray):
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for _, forest in _forests(batches):
            whole, points, best = owners(forest, codebooks)
            balls, owner = np.concatenate([b for b, _ in whole]), np.concatenate([o for _, o in whole])
            counts = forest.spans[balls, 1] - forest.spans[balls, 0]
            np.add.at(total, forest.spans[balls, 4] * entries + owner, np.column_stack([forest.sums[balls], counts]))
            part = points // (len(forest.points) // parts)
            np.add.at(total, part * entries + best, np.column_stack([forest.points[points], np.ones_like(points)]))
        slots = np.flatnonzero(total[:, -1])
        yield pd.DataFrame({"slot": slots, "total": list(total[slots])})

    return add_up


def _encode(codebooks: np.ndarray):
    parts = len(codebooks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, forest in _forests(batches):
            whole, points, best = owners(forest, codebooks)
            entry = np.empty(len(forest.points), np.int64)
            entry[points] = best
            for balls, owner in whole:
                for (first, last), o in zip(forest.spans[balls, :2], owner, strict=True):
                    entry[first:last] = o
            n = len(row.ids)
            part = np.repeat(np.arange(parts), n)
            squares = ((forest.points - codebooks[part, entry]) ** 2).sum(1)
            codes, errors = np.empty((n, parts), np.uint8), np.zeros(n, np.int64)
            codes[forest.place, part] = entry
            np.add.at(errors, forest.place, squares)
            yield pd.DataFrame({"vec_id": row.ids, "label": row.labels, "code": [c.tobytes() for c in codes], "error": errors})

    return encode


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(vector) > 0), F.lit(False))


def compress_vectors(
    vectors: DataFrame, vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: whole numbers by part, entry and component.

    ``vectors`` needs ``vec_id``, ``label`` and the ``vector`` column.  The
    codes have ``vec_id``, ``label`` (as text), ``code`` (one byte per part) and
    ``error``, the squared distance to the decoded vector; other columns are
    dropped.  Components are scaled by 4096 and rounded down; beyond +-32768
    they are cut off.  The codebooks start with the vectors of the smallest
    ids (at equal ids, the smaller vectors, each distinct row once).  Rows with
    a missing vector or one with missing or infinite components are left out,
    also those whose length differs from that of the first vector.  Without any
    usable vector both results are empty.
    """
    if entries > 256:
        raise ValueError("a code holds one byte per part, which names up to 256 entries")
    kept = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    kept = kept.where(usable(F.col("vector")))
    order = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    start = kept.select("vec_id", "vector").distinct().orderBy(*order).limit(entries).collect()
    spark = vectors.sparkSession
    if not start:
        return spark.createDataFrame([], "vec_id long, label string, code binary, error long"), np.zeros((parts, 0, 0), np.int64)
    length = len(start[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = np.floor(np.array([row.vector for row in start if len(row.vector) == length]) * SCALE)
    codebooks = np.clip(first, -LIMIT, LIMIT).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    blocks = stored(kept.where(F.size("vector") == length).mapInPandas(_plant_blocks(parts), _BLOCK_SCHEMA), "vector-blocks")
    for _ in range(rounds):
        totals = blocks.drop("ids", "labels", "place").withColumn("place", F.lit(b""))
        totals = totals.mapInPandas(_add_up(codebooks), "slot long, total array<long>")
        sums = [F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(codebooks.shape[2] + 1)]
        # One row per codebook entry.
        for slot, *total, count in totals.groupBy("slot").agg(*sums).collect():
            codebooks[divmod(slot, codebooks.shape[1])] = [t // count for t in total]
    codes = blocks.mapInPandas(_encode(codebooks), "vec_id long, label string, code binary, error long")
    return codes, codebooks


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed ``error`` of all vectors with the same label; NULL labels count together."""
    codes = stored(codes, "vector-codes")
    named = codes.withColumn("__label", F.struct("label"))
    return named.join(aggregate_for_join(named, "__label", F.sum("error").alias("label_error")), "__label").drop("__label")


def codebook_digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
