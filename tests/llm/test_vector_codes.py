"""Vector codes against plain training that looks at every part."""

from __future__ import annotations

import math

import numpy as np
import pytest

from silverline.llm import vector_codes


def _plain(vectors: dict[int, list], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    ids = sorted(vectors)
    scaled = np.array([[math.floor(4096 * x) for x in vectors[i]] for i in ids]).reshape(len(ids), parts, -1)
    books = scaled[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = ((scaled[:, :, None] - books[None]) ** 2).sum(3)
        codes = squares.argmin(2)
        if step == rounds:
            break
        for p in range(parts):
            for e in range(books.shape[1]):
                own = scaled[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    return {i: (bytes(c.tolist()), int(s)) for i, c, s in zip(ids, codes, squares.min(2).sum(1))}, books


def _compressed(df, **options) -> tuple[dict, np.ndarray]:
    codes, books = vector_codes.compress_vectors(df, **options)
    return {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()}, books


@pytest.mark.parametrize("kind", ["clusters", "grid", "copies"])
def test_codes_equal_plain_training(spark, kind):
    rng = np.random.default_rng(8)
    if kind == "clusters":
        values = rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 16)) / 50
    elif kind == "grid":  # many equal distances
        values = rng.integers(-2, 3, (900, 16)) / 4096
    else:
        values = np.where(rng.random((1200, 1)) < 0.6, 0.25, rng.normal(size=(1200, 16)))
    vectors = {int(i): [float(np.float32(x)) for x in v] for i, v in enumerate(values)}
    df = spark.createDataFrame([(i, v, i % 3) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int").repartition(3)
    want, books = _plain(vectors, 4, 16, 6)
    got, got_books = _compressed(df, parts=4)
    assert (got_books == books).all() and got == want


def test_unusable_vectors_are_left_out(spark):
    good = [float(x) for x in range(8)]
    rows = [
        (3, good, None, "x"), (4, None, 1, "x"), (5, [None, *good[1:]], 1, "x"), (6, [math.nan, *good[1:]], 1, "x"), (7, [math.inf, *good[1:]], 1, "x"),
        (8, good[:4], 1, "x"), (9, [], 1, "x"), (10, [1e38, *good[1:]], None, "x"), (3, good, None, "x"), (11, [-x for x in good], 2, "x"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    codes, books = vector_codes.compress_vectors(df)
    rows = sorted(tuple(r) for r in vector_codes.with_label_error(codes).select("vec_id", "label_error", "error").collect())
    assert [r[0] for r in rows] == [3, 3, 10, 11] and books.shape == (8, 3, 1)
    assert rows[0][1] == rows[2][1] == 2 * rows[0][2] + rows[2][2]  # missing labels count together
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(df, parts=3)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress_vectors(df)
    assert codes.count() == 0 == books.size and len(vector_codes.codebook_digest(books)) == 64


def test_whole_balls_are_given_away():
    """Parts in well separated clusters are assigned without looking at most of them."""
    rng = np.random.default_rng(9)
    centres = rng.integers(-4000, 4000, (16, 8))
    vectors = centres[rng.integers(0, 16, 4000)] + rng.integers(-3, 4, (4000, 8))
    forest = vector_codes.plant(vectors, 1)
    whole, points, _ = vector_codes.owners(forest, centres[None])
    owned = sum(int((forest.spans[b, 1] - forest.spans[b, 0]).sum()) for b, _ in whole)
    assert owned + len(points) == 4000 and owned > 3500
