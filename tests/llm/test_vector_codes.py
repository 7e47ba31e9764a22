"""Vector codes against k-means with all distances, on made-up vectors."""

import random

import numpy as np
import pytest

from tripstack.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, near binary"


def plain_version(vectors, parts, entries, rounds):
    """vectors: lists by id."""
    ids = sorted(vectors)
    points = np.floor(256 * np.array([vectors[i] for i in ids], dtype=np.float64)).astype(np.int64).reshape(len(ids), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for k in range(rounds + 1):
        square = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        own = square.argmin(axis=2)
        if k == rounds:
            return {i: (bytes(c.tolist()).hex(), int(e)) for i, c, e in zip(ids, own, square.min(axis=2).sum(axis=1))}, books
        for p in range(parts):
            for e in range(books.shape[1]):
                if (own[:, p] == e).any():
                    books[p, e] = points[own[:, p] == e, p].sum(axis=0) // (own[:, p] == e).sum()


def made_up(n, width, seed=3):
    r = random.Random(seed)
    centres = [[r.gauss(0, 0.4) for _ in range(width)] for _ in range(12)]
    return {3 * k + 1: [float(np.float32(x + r.gauss(0, 0.1))) for x in r.choice(centres)] for k in range(n)}


@pytest.mark.parametrize("n, entries, rounds", [(900, 64, 2), (900, 20, 6), (40, 64, 2), (1, 64, 2)])
def test_codes_equal_plain_k_means(spark, n, entries, rounds):
    held = made_up(n, 16)
    held |= {3 * k + 2: [0.25] * 16 for k in range(30 if n > 1 else 0)}  # equal vectors, and so ties
    odd = [(10_000, None), (10_001, [0.1] * 15 + [None]), (10_002, [float("nan")] * 16), (0, [float("-inf")] + [0.0] * 15)]
    rows = [(i, v, 1, "x", b"y") for i, v in [*held.items(), *odd]]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=entries, rounds=rounds)
    expected, expected_books = plain_version(held, 4, entries, rounds)
    assert {r.row.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert (books == expected_books).all()


def test_bounds_spare_most_parts_a_look_at_all_entries():
    r = np.random.default_rng(1)
    centres = r.integers(-400, 400, (64, 4)).astype(float)
    points = np.floor(centres[r.integers(0, 64, 5000)] + r.normal(0, 20, (5000, 4)))
    near, bound = vector_codes.closest(points, centres, 16)
    book = centres + r.integers(-3, 4, centres.shape)
    asked = []
    real = vector_codes.closest
    vector_codes.closest = lambda p, *a: asked.append(len(p)) or real(p, *a)
    try:
        near, bound, _ = vector_codes.reassign(points, book, np.sqrt(((book - centres) ** 2).sum(axis=1)), near, bound)
    finally:
        vector_codes.closest = real
    square = ((points[:, None] - book) ** 2).sum(axis=2)
    assert (near[:, 0] == square.argmin(axis=1)).all() and sum(asked) < 50
    exact = np.sqrt(np.take_along_axis(square, near.astype(int), axis=1))
    assert (bound[:, :-1] <= exact).all()


def test_empty_table(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 2, "", b"")], SCHEMA))
    assert coded.count() == 0 and books.size == 0
