"""Hard negatives against brute force, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vialake.llm import hard_negatives


def _expected(ids, labels, x, stride):
    """Every anchor against every row, with no bounds."""
    rows = []
    for a in np.flatnonzero(ids % stride == 0):
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-int(x[i] @ x[a]), ids[i]))
        score = {i: int(x[i] @ x[a]) for i in order}
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            rows += [(ids[a], ids[p], r + 1, ids[n], score[p], score[n]) for r, n in enumerate(near[:5])]
    return sorted(tuple(map(int, r)) for r in rows)


def _table(spark, folder, ids, labels, vectors):
    rows = [(int(i), None if b is None else int(b), v, "x") for i, b, v in zip(ids, labels, vectors)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, row string")
    df.repartition(3).write.parquet(f"{folder}/embeddings.parquet")


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equal_to_brute_force(spark, tmp_path, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 8 * 64 * 20)  # several groups of anchors
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 64)) / 8
    ids, group = random.permutation(3000), random.integers(0, 6, 3000)
    x = (centres[group] + random.normal(size=(3000, 64)) * spread / 8).astype(np.float32)
    x[100:140] = x[100]  # repeated vectors
    labels = np.where(random.random(3000) < 0.4, 3, group)  # one label has a large share
    odd = [(9000, 1, None), (9100, None, [0.1] * 64), (9200, 1, [float("nan")] * 64), (9300, 1, [None] * 64), (9400, 1, [0.5] * 3)]
    _table(spark, tmp_path, [*ids, *(o[0] for o in odd)], [*labels, *(o[1] for o in odd)], [*x.tolist(), *(o[2] for o in odd)])
    got = hard_negatives.embedding_negatives(spark, str(tmp_path))
    moved = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    assert sorted(map(tuple, got.collect())) == _expected(ids, moved, np.floor(256 * x.astype(float)).astype(int), 100)
    assert got.count() == len(got.collect())


def test_no_rows_and_lone_anchor(spark, tmp_path):
    _table(spark, tmp_path / "none", [], [], [])
    assert hard_negatives.embedding_negatives(spark, str(tmp_path / "none")).count() == 0
    _table(spark, tmp_path / "lone", [100, 1], [1, 2], [[0.5, 0.5], [0.5, 0.5]])
    assert hard_negatives.embedding_negatives(spark, str(tmp_path / "lone")).count() == 0


def test_most_dimensions_are_not_read():
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 64)) / 8
    x = np.floor(256 * (centres[random.integers(0, 40, 16_000)] + random.normal(size=(16_000, 64)) * 0.02))
    whole = np.arange(len(x))
    dims = [c.tobytes() for c in np.ascontiguousarray(x.T)]
    block = hard_negatives.Block(whole.tobytes(), whole.tobytes(), whole.tobytes(), dims)
    read = []
    block.columns = _Counting(block.columns, read)
    for i in range(20):
        places, scores = block.scores(x[i], whole, -np.inf, np.inf, 5)
        assert set(np.sort(x @ x[i])[-5:]) <= set(scores)
    assert sum(read) < 0.5 * 20 * x.size


class _Counting:
    """An array that notes how many values are read from it."""

    def __init__(self, array, read):
        self.array, self.read = array, read

    def __getitem__(self, key):
        part = self.array[key]
        self.read.append(part.size)
        return part
