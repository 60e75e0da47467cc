"""Clusters of vectors against plain integer arithmetic."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestline.llm import clusters, queries


def expected(vectors, k, rounds):
    """{position: (cluster, distance)} and centroids, by comparing all distances."""
    drawn = sorted(vectors, key=lambda v: (hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [list(v) for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in vectors]
        for i in set(own):
            members = [v for (_, v), o in zip(vectors, own) if o == i]
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((key, *nearest(v)[::-1]) for key, v in vectors), centroids


@pytest.mark.parametrize("spread", [3, 40, 10**12])
def test_clusters_match_all_distances(spark, spread):
    pick = np.random.default_rng(spread)
    data = [(i, pick.integers(-spread, spread, 4).tolist()) for i in range(400)]
    data += [data[7], data[7]]
    unusable = [(900, None), (901, [1, 2, 3]), (902, [1, None, 3, 4]), (903, [])]
    table = spark.createDataFrame(data + unusable, "id long, vector array<long>").withColumn("cluster", F.lit("clash"))
    found, centroids = clusters.cluster_vectors(table, clusters=6, rounds=3, dimensions=4)
    want, at = expected(data, 6, 3)
    assert centroids == at
    assert sorted(map(tuple, found.collect())) == [(i, c, min(d, 2**63 - 1)) for i, c, d in want]


def test_fewer_vectors_than_clusters(spark):
    two = spark.createDataFrame([(1, [5]), (2, [5])], "id long, vector array<long>")
    found, centroids = clusters.cluster_vectors(two, clusters=5, dimensions=1)
    assert centroids == [[5], [5]] and {r.cluster for r in found.collect()} == {0}
    none, centroids = clusters.cluster_vectors(two.limit(0), dimensions=1)
    assert centroids == [] and clusters.with_inertia(none).count() == 0


def test_vector_clusters_report(spark, tmp_path):
    pick = np.random.default_rng(1)
    data = [(i, pick.normal(size=64).tolist()) for i in range(200)] + [(200, None), (201, [float("nan")] * 64)]
    spark.createDataFrame(data, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int).tolist()) for i, v in data[:200]]
    want, centroids = expected(whole, 16, 3)
    found = sorted(queries.vector_clusters(spark, str(tmp_path)).collect())
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == want
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for *_, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
