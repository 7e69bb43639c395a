"""Hard negatives against a brute-force search on vectors made up here."""

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.hard_negatives import Rows, WindowSearch, angles_to, mine_hard_negatives, reference_directions

SCHEMA = "vec_id long, label int, embedding array<double>, rank int, score double"


def clustered(count, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    return np.round(centres[np.arange(count) % 12] + 0.4 * rng.normal(size=(count, size)), 2)


def brute_force(ids, labels, vectors, every, k=5):
    whole = np.floor(vectors * 256).astype(np.int64)
    for a in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            low, high = 80 * scores[p], 100 * scores[p]
            fitting = [i for i in order if labels[i] != labels[a] and low <= 100 * scores[i] <= high][:k]
            for rank, n in enumerate(fitting, 1):
                yield tuple(map(int, (ids[a], ids[p], rank, ids[n], scores[p], scores[n])))


def test_mining_equals_brute_force(spark):
    vectors, ids = clustered(400, 10, 1), np.arange(400)
    vectors[100:120] = vectors[0]  # ties
    labels = ids % 5
    rows = [(int(i), int(y), v.tolist(), 1, 0.5) for i, y, v in zip(ids, labels, vectors)]
    odd = [(None, 1, [1.0] * 10), (500, None, [1.0] * 10), (600, 1, None), (700, 1, []), (800, 1, [float("nan")] * 10),
           (900, 2, [None] * 10)]
    df = spark.createDataFrame(rows + [(*r, 1, 0.5) for r in odd], SCHEMA).repartition(3)
    want = set(brute_force(ids, labels, vectors, 20))
    for block in (1_000_000, 50):  # all anchors at once, and five at a time
        got = mine_hard_negatives(df, F.col("vec_id") % 20 == 0, block_components=block).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert mine_hard_negatives(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_angle_bounds_spare_most_scores():
    vectors = np.floor(clustered(3000, 64, 2) * 256)
    norms, angles = angles_to(vectors, reference_directions(vectors))
    assert angles.shape[1] < 40
    labels = np.arange(3000) % 7
    part = lambda rows: Rows(np.arange(3000)[rows], labels[rows], vectors[rows], norms[rows], angles[rows])
    anchors = part(slice(0, 3000, 100))
    search = WindowSearch(anchors, np.full((30, 1), -(2**62)), np.full((30, 1), 2**62), 5, same_label=True)
    for start in range(0, 3000, 250):
        search.show(part(slice(start, start + 250)))
    pairs = sum(int((labels == y).sum()) - 1 for y in anchors.labels)
    assert search.scored < pairs / 3
