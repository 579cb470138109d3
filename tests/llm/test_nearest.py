"""Nearest neighbours reach the recall of 0.9 against an exact search and keep its order."""

import numpy as np

from marketlens.llm.nearest import nearest_embeddings, nearest_neighbours


def test_recall_and_order(spark):
    """Vectors are random, of different lengths, with repeated ones and odd rows."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 24, "x"), (5040, [float("nan")] * 24, "x"), (5060, [None] + [1.0] * 23, "x"), (5080, [1.0, 2.0], "x"), rows[20]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    got = nearest_neighbours(df, df.where("vec_id % 20 = 0")).toPandas()
    hits = []
    for query, part in got.groupby("query_id"):
        part = part.sort_values("rank")
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert part["rank"].tolist() == list(range(1, 21)) and query not in set(part.vec_id)
        assert np.allclose(part.score, scores[part.vec_id], atol=1e-12)
        assert sorted(zip(-part.score, part.vec_id)) == list(zip(-part.score, part.vec_id))
        hits.append(len(set(part.vec_id) & set(np.lexsort((np.arange(3000), -scores))[:20])) / 20)
    assert len(hits) == 150 and np.mean(hits) >= 0.9


def test_recall_on_stored_vectors(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").toPandas()
    vectors, ids = np.stack(stored.embedding).astype(float), stored.vec_id.to_numpy()
    hits = []
    for query, part in nearest_embeddings(spark, folder).toPandas().groupby("query_id"):
        scores = np.where(ids == query, -np.inf, vectors @ vectors[ids == query][0])
        hits.append(len(set(part.vec_id) & set(ids[np.lexsort((ids, -scores))[:20]])) / 20)
    assert len(hits) == (ids % 20 == 0).sum() and np.mean(hits) >= 0.9


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert nearest_neighbours(df.limit(0), df).collect() == []
