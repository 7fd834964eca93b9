import numpy as np
import pytest

from onblock.llm.neighbours import build_index, search_index
from onblock.llm.queries import nearest_neighbours
from tests.helpers import collect_tuples
from tests.samples import table


def exact_neighbours(rows, k=20):
    """Return each query's top ``k`` neighbours using brute-force inner product search."""
    arrays = {n: np.array(vector or [], float) for n, vector in rows if n is not None}
    valid = {
        n: array
        for n, array in arrays.items()
        if np.isfinite(array).all() and array.any()
    }
    neighbours = []
    for query_id in sorted(n for n in valid if n % 20 == 0):
        query = valid[query_id]
        ids = [
            n
            for n, vector in valid.items()
            if n != query_id and len(vector) == len(query)
        ]
        products = np.reshape([valid[n] for n in ids], (-1, len(query))) * query
        top_k = sorted(zip(-products.cumsum(axis=1)[:, -1], ids))[:k]
        neighbours += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, exact):
    """Check the ranking and return the fraction of true neighbours found with exact scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = {(q, n, score) for q, _, n, score in actual} & {
        (q, n, score) for q, _, n, score in exact
    }
    return len(hits) / len(exact)


def test_recall_on_sample_corpus(spark, sample_corpus):
    exact = exact_neighbours(sample_corpus.rows("embeddings", "vec_id", "embedding"))

    assert (
        recall(collect_tuples(nearest_neighbours(spark, sample_corpus.folder)), exact)
        >= 0.99
    )


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_small_index_returns_all_candidates_and_skips_invalid_vectors(
    spark, request, name
):
    corpus = request.getfixturevalue(name)

    actual = collect_tuples(nearest_neighbours(spark, corpus.folder))

    assert actual == exact_neighbours(corpus.rows("embeddings", "vec_id", "embedding"))


def test_recall_on_persisted_shards_with_clusters_duplicates_and_varying_norms(
    spark, folder
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[:1000] = vectors[rng.integers(5, size=1000)] + rng.normal(
        0, 0.02, (1000, 32)
    )
    vectors[::3] = vectors[-1]
    rows = list(enumerate(vectors.tolist()))
    embeddings = table(spark, "vec_id long, embedding array<double>", rows)

    build_index(embeddings, shard_rows=2000).write.parquet(folder)
    index = spark.read.parquet(folder)
    neighbours_df = search_index(
        index, embeddings.filter("vec_id % 20 = 0"), 20, block_rows=100
    )

    assert index.selectExpr("count(*)", "sum(size(vec_ids))").first() == (3, 6000)
    assert recall(collect_tuples(neighbours_df), exact_neighbours(rows)) >= 0.95
