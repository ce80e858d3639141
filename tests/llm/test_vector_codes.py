"""Vector codes against a plain computation, on small vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetlens.llm import vector_codes
from fleetlens.llm.common import prepare

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int"


def plain_codes(rows: dict[int, list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and final codebooks, every part measured against every entry."""
    x = np.array([[math.floor(4096 * float(np.float32(c))) for c in rows[i]] for i in sorted(rows)]).reshape(len(rows), 8, -1)
    books = x[:16].transpose(1, 0, 2).copy()
    for last in range(7):
        apart = ((x[:, :, None] - books) ** 2).sum(axis=3)
        best = apart.argmin(axis=2)
        if last < 6:
            for part in range(8):
                for entry in set(best[:, part]):
                    own = x[best[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    return best, apart.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("count,spread,remembered", [(300, 0.1, 1 << 20), (300, 0.01, 5), (9, 1.0, 1 << 20)])
def test_codes_equal_a_plain_computation(spark, monkeypatch, count, spread, remembered):
    monkeypatch.setattr(vector_codes, "REMEMBERED", remembered)
    rng = np.random.default_rng(count)
    rows = {i: rng.normal(0, spread, 16).tolist() for i in range(count)}
    rows |= {count + k: rows[0] for k in range(20)}
    odd = [(-1, None, 1, 0), (-2, [None] * 16, 1, 0), (-3, [float("nan")] * 16, 1, 0), (-4, [float("inf")] + [0.0] * 15, 1, 0), (None, [0.0] * 16, 1, 0)]
    prepare(spark)
    vectors = spark.createDataFrame([(i, v, i % 3 or None, 7) for i, v in rows.items()] + odd, SCHEMA).repartition(3)
    books = vector_codes.learn_codebooks(vectors)
    found = {r.vec_id: r for r in vector_codes.with_label_error(vector_codes.encode_vectors(vectors, books)).collect()}
    codes, errors, entries = plain_codes(rows)
    assert (books.entries == entries).all() and sorted(found) == sorted(rows)
    for i, code, error in zip(sorted(rows), codes, errors):
        assert (found[i].code, found[i].error) == (bytes(code.tolist()).hex(), error)
        assert found[i].label_error == sum(e for k, e in zip(sorted(rows), errors) if k % 3 == i % 3)


def test_no_usable_vectors(spark):
    prepare(spark)
    vectors = spark.createDataFrame([(1, None, 1, 0)], SCHEMA)
    assert vector_codes.learn_codebooks(vectors) is None
    assert vector_codes.encode_vectors(vectors, None).count() == 0
