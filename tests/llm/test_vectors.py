"""Vector operators on small random vectors, compared with all products."""

import numpy as np
import pytest

from helpwise.llm import embedding_links, hnsw, topk

SCHEMA = "vec_id long, embedding array<float>, label int"


def some_vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(0, 0.12, 16)).astype(np.float32).tolist(), i % 2) for i in range(400)]
    rows += [(400, rows[3][1], rows[3][2]), (401, [0.0] * 16, 0), (402, None, 0), (403, rows[5][1], None),
             (404, [float("nan")] * 16, 1), (405, [None] * 16, 1)]
    return rows


def test_embedding_links_match_all_pairs(spark):
    rows = some_vectors()
    found = {r.vec_id: r for r in embedding_links.link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    good = [r for r in rows if r[0] < 401]
    vectors = np.array([r[1] for r in good], float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([r[2] for r in good])
    near = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    links = near.sum(1)
    assert sum(found[i].n_links for i in range(401)) >= 0.95 * links.sum() > 0
    assert all(found[i].n_links <= links[i] for i in range(401))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(401, 406))
    assert found[400].component_id == found[3].component_id


def test_bound_holds_in_double_precision(spark):
    a, b = np.random.default_rng(3).normal(size=(2, 16)) * [[1.0], [0.1]] + 1
    cosine = float(a @ b / np.sqrt((a @ a) * (b @ b)))
    rows = spark.createDataFrame([(0, a.tolist(), 1), (1, b.tolist(), 1)], "vec_id long, embedding array<double>, label int")
    links = [embedding_links.link_embeddings(rows, cosine=cosine + x).agg({"n_links": "sum"}).first()[0] for x in (-1e-12, 1e-12)]
    assert links == [2, 0]


def test_rare_links_are_found_by_a_poor_graph():
    class Poor:
        """Narrow beams see only the first vectors."""

        def __init__(self, vectors):
            self.vectors = vectors

        def search(self, queries, beam):
            sims = queries @ self.vectors[:beam].T
            ids = np.argsort(-sims, 1)
            return ids, np.take_along_axis(sims, ids, 1)

    vectors = np.random.default_rng(1).normal(size=(1500, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    indexed, queries = vectors[:1000], vectors[1000:]
    audited = np.random.default_rng(4).permutation(500)[:embedding_links.AUDITED]
    lone = min(set(range(500)) - set(audited))
    queries[lone] = indexed[900]
    found = embedding_links.links_between(Poor(indexed), queries, 0.93)
    assert np.argwhere(found).tolist() == [[lone, 900]]


def test_top_products_match_all_products(spark):
    rows = some_vectors()
    found = topk.top_inner_products(spark.createDataFrame(rows, SCHEMA), lambda i: i % 20 == 0, k=7).toPandas()
    good = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    ids, numbers = np.array([r[0] for r in good]), np.floor(np.array([r[1] for r in good], float) * 64).astype(int)
    assert set(found.query_id) == {i for i in ids if i % 20 == 0}
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = numbers @ numbers[ids == query][0]
        other = ids != query
        order = np.lexsort((ids[other], -scores[other]))[:7]
        assert own.vec_id.tolist() == ids[other][order].tolist()
        assert own.score.tolist() == scores[other][order].tolist()
    assert topk.top_inner_products(spark.createDataFrame([], SCHEMA), lambda i: i % 20 == 0).count() == 0


def test_equal_vectors_are_spread_over_buckets(spark, monkeypatch):
    sizes, packed = [], topk.packed

    def watched(rows, group):
        sizes.extend(r["count"] for r in rows.groupBy("dim", group).count().collect())
        return packed(rows, group)

    monkeypatch.setattr(topk, "packed", watched)
    monkeypatch.setattr(topk, "BUCKET", 100)
    rng = np.random.default_rng(4)
    rows = [(i, [1.0, 2.0] if i % 3 == 0 else rng.normal(size=2).tolist(), 0) for i in range(3000)]
    found = topk.top_inner_products(spark.createDataFrame(rows, SCHEMA), lambda i: i % 500 == 0, k=5)
    assert found.count() == 30
    assert max(sizes) < 200


def test_large_components_take_part_or_raise(spark):
    rows = [(0, [2.0 ** 22, 1.0], 0), (1, [2.0 ** 24, -3.0], 0), (2, [1.0, 1.0], 0)]
    found = topk.top_inner_products(spark.createDataFrame(rows, SCHEMA), lambda i: i == 0, k=2).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 2 ** 58 - 3 * 2 ** 12), (2, 2 ** 34 + 2 ** 12)]
    with pytest.raises(Exception, match="too long for exact 64-bit products: vector 3"):
        topk.top_inner_products(spark.createDataFrame([*rows, (3, [1e30, 0.0], 0)], SCHEMA), lambda i: i == 0).collect()


def test_pruned_buckets_lose_no_candidate():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-60, 60, (2000, 12))
    bucket = topk.Bucket(np.arange(2000), vectors)
    for query in vectors[:50]:
        scores = vectors @ query
        for least in (np.sort(scores)[-5], np.sort(scores)[-200], 1):
            place = bucket.candidates(query, float(np.linalg.norm(query)), least)
            assert set(np.flatnonzero(scores >= least)) <= set(bucket.ids[place])


def test_search_returns_few_rows_however_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(topk, "BUCKET", 50)
    sizes, run_search = [], topk.run_search

    def watched(*args):
        found = run_search(*args)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(topk, "run_search", watched)
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(4000)]
    found = topk.top_inner_products(spark.createDataFrame(rows, SCHEMA), lambda i: i % 200 == 0, k=5)
    assert found.count() == 100 and sizes[0] <= 100 * topk.STREAMS


def test_shards_of_a_group_find_the_same_links_in_little_memory(spark, monkeypatch):
    rows = spark.createDataFrame(some_vectors(), SCHEMA)
    whole = embedding_links.link_embeddings(rows).orderBy("vec_id").collect()
    monkeypatch.setattr(embedding_links, "SHARD", 30)
    monkeypatch.setattr(embedding_links, "TOGETHER", 16)
    assert embedding_links.link_embeddings(rows).orderBy("vec_id").collect() == whole


def test_wide_beams_visit_few_vectors_at_once(monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(1500, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    index, most, search = hnsw.SmallWorld(vectors), [], hnsw.SmallWorld.beam_search
    whole = index.search(vectors, 256)
    monkeypatch.setattr(hnsw.SmallWorld, "beam_search", lambda self, queries, *a: most.append(len(queries)) or search(self, queries, *a))
    monkeypatch.setattr(hnsw, "NUMBERS", 2 ** 20)
    parts = index.search(vectors, 256)
    assert max(most) * 32 * 25 * 16 <= 2 ** 20
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))
