import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm.embedding_dedup import bucket_rows, candidate_pairs


def test_unrelated_vectors_of_one_label_give_hardly_any_candidates(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((800, 64))
    near = base[:200] + 0.25 * rng.standard_normal((200, 64))
    rows = [(i, "x", [float(v) for v in row]) for i, row in enumerate(np.concatenate((base, near)))]
    vectors = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>")
    classes = bucket_rows(vectors, "vec_id", "embedding", "label", 32, 14, 2.5, 7).withColumn("rep", F.col("id"))
    found = {(r.a, r.b) for r in candidate_pairs(classes, 0.93).collect()}
    unit = np.concatenate((base, near)).astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = {(int(a), int(b)) for a, b in np.argwhere(np.triu(unit @ unit.T, 1) >= 0.93)}
    assert len(linked) > 150 and len(linked & found) >= 0.99 * len(linked)
    buckets = np.array([r.buckets for r in classes.orderBy("rep").select("buckets").collect()])
    together = sum(int(np.any(buckets[i] == buckets[i + 1 :], axis=1).sum()) for i in range(len(buckets)))
    assert len(found - linked) < (together - len(linked)) / 10
