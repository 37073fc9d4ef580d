"""Vector codes, whitening and their parts on small random vectors, compared with plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpwise.llm import jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def some_rows(count=300, size=16, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.2, size)).astype(np.float32).tolist(), i % 4 or None, "own") for i in range(count)]
    rows += [(count, rows[7][1], 1, None), (None, rows[8][1], 1, None), rows[9]]
    return rows + [(900, None, 1, None), (901, [], 1, None), (902, [None] * size, 2, None), (903, [float("inf")] * size, 2, None)]


def plain_codes(x, parts, entries, rounds):
    """Every part compared with every entry in every round."""
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        squares = ((x[:, :, None] - books) ** 2).sum(-1)
        own = squares.argmin(-1)
        if last:
            return books, own, squares.min(-1).sum(1)
        for p in range(parts):
            for e in set(own[:, p]):
                books[p, e] = x[own[:, p] == e, p].sum(0) // (own[:, p] == e).sum()


def test_codes_equal_plain_rounds(spark):
    rows = some_rows()
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), keep=("vec_id", "label"), parts=4, entries=10)
    good = sorted(rows[:303], key=lambda r: (r[0] is None, r[0]))
    books, own, errors = plain_codes(np.floor(np.array([r[1] for r in good], float) * 4096).astype(int), 4, 10, 6)
    assert (found.codebooks == books).all()
    expected = sorted((str(r[0]), bytes(o.astype(np.uint8)).hex(), int(e)) for r, o, e in zip(good, own, errors, strict=True))
    assert sorted((str(r.vec_id), r.code, r.error) for r in found.codes.collect()) == expected


def test_ties_go_to_the_lower_entry(spark):
    rows = [(i, [float(v)], 0, None) for i, v in enumerate([0, 0, 2, 4, 1, 1, 3, 3, 3])]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), scale=1, parts=1, entries=4, rounds=3)
    books, own, _ = plain_codes(np.array([r[1] for r in rows], int), 1, 4, 3)
    assert (found.codebooks == books).all()
    assert [r.code for r in found.codes.orderBy("vec_id").collect()] == [f"{o:02x}" for o in own[:, 0]]


def test_bounds_spare_comparisons_and_never_a_change():
    rng = np.random.default_rng(5)
    x = rng.integers(-500, 500, (2000, 2, 4))
    books = x[:16].transpose(1, 0, 2)
    kept, _ = vector_codes.assign(x, books, 4)
    for step, near in ((60, 4), (20, 3), (5, 2), (0, 2)):
        moved = books + rng.integers(-step, step + 1, books.shape)
        moves = np.sqrt(((moved - books) ** 2.0).sum(2)) * (1 + vector_codes.SLACK)
        kept, needed = vector_codes.assign(x, moved, near, kept, moves)
        books = moved
        squares = ((x[:, :, None] - books) ** 2).sum(-1)
        assert (kept["own"] == squares.argmin(-1)).all()
        assert needed.sum() <= 4000
    assert needed.sum() < 400  # without movement only near ties are compared


def test_no_vectors_no_codes(spark):
    found = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, None)], SCHEMA))
    assert found.codes.count() == 0 and found.codes.columns == ["vec_id", "label", "code", "error"]
    few = vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0, 2.0], 1, None)], SCHEMA), parts=2).codes.collect()
    assert [(r.code, r.error) for r in few] == [("0000", 0)]


def test_vectors_that_cannot_be_coded_raise(spark):
    for own, message in (([1e30, 0.0], "too large"), ([1.0, 2.0, 3.0, 4.0], "not all vectors")):
        rows = spark.createDataFrame([(1, [1.0, 2.0], 1, None), (2, own, 1, None)], SCHEMA)
        with pytest.raises(Exception, match=message):
            vector_codes.compress_vectors(rows, parts=2).codes.collect()


def test_label_errors_add_up(spark, tmp_path):
    rows = [(r[0], (r[1] or []) * 1, r[2], r[3]) for r in some_rows()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    coded = jobs.compress_embeddings(spark, str(tmp_path)).toPandas()
    assert len(coded) == 303 and coded.codebooks_sha256.nunique() == 1
    assert coded.drop_duplicates("label_error").label_error.sum() == coded.error.sum()


def whole_vectors(spark, x):
    return spark.createDataFrame([(i, v.tolist(), "own") for i, v in enumerate(x)], "vec_id long, v array<long>, whitened string")


def test_whitened_vectors_match_a_singular_value_decomposition(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(500, 40)) @ rng.normal(size=(40, 40)) * 30).astype(np.int64) + 1000000
    found = whitening.whiten_vectors(whole_vectors(spark, x), keep=("vec_id", "whitened"), components=12)
    rows = found.rows.orderBy("vec_id").collect()
    own = np.array([r.whitened for r in rows])
    centred = x - x.sum(0) / 500
    left, sizes, _ = np.linalg.svd(centred, full_matrices=False)
    true = left[:, :12] * np.sqrt(500)
    assert np.abs(own * np.sign((own * true).sum(0)) - true).max() < 1e-9
    assert np.allclose(found.explained, (sizes ** 2 / (sizes ** 2).sum())[:12], rtol=1e-12)
    assert found.count == 500 and found.identity_error < 1e-11
    assert [int(r.deviation) for r in rows] == [sum(int(v) ** 2 for v in 500 * own - x.sum(0)) for own in x]


def test_corrections_find_close_eigenvalues_in_many_dimensions():
    rng = np.random.default_rng(7)
    turn = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    values = np.concatenate([[5, 4.999, 4.99, 3], np.linspace(2.9, 0.1, 296)])
    matrix, passes = turn * values @ turn.T, []

    def product(block):
        passes.append(block.shape[1])
        return matrix @ block

    found, vectors = whitening.leading_eigenpairs(product, 300, 6)
    assert np.allclose(found, values[:6], rtol=1e-13)
    assert np.abs(np.abs((vectors * turn[:, :6]).sum(0)) - 1).max() < 1e-10
    assert len(passes) < 200


def test_vectors_without_variance_have_no_components(spark):
    equal = whitening.whiten_vectors(whole_vectors(spark, np.full((5, 3), 7)))
    assert [(r.whitened, int(r.deviation)) for r in equal.rows.collect()] == [([], 0)] * 5
    assert equal.explained == [] and equal.identity_error == 0
    assert whitening.whiten_vectors(whole_vectors(spark, np.zeros((0, 3)))).rows.count() == 0
    flat = np.column_stack([np.arange(6), np.arange(6) * 2, np.ones(6, int)])
    assert {len(r.whitened) for r in whitening.whiten_vectors(whole_vectors(spark, flat)).rows.collect()} == {1}


def test_large_deviations_stay_exact(spark):
    x = np.array([[0], [2 ** 40], [2 ** 41 + 1]])
    rows = whitening.whiten_vectors(whole_vectors(spark, x)).rows.orderBy("vec_id").collect()
    assert [int(r.deviation) for r in rows] == [(3 * int(v) - int(x.sum())) ** 2 for v in x[:, 0]]


def test_whitened_rows_by_component(spark, tmp_path):
    spark.createDataFrame(some_rows(), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whiten_embeddings(spark, str(tmp_path))
    assert found.groupBy("component").count().where(F.col("count") != 303).count() == 0
    assert found.agg(F.max("component"), F.max("n"), F.max("identity_error") < 1e-9).first()[:] == (16, 303, True)
