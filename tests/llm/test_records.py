"""Archives, near duplicates, quality and vector searches on small made-up rows."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vialake.llm import cover_tree, multi_index, near_duplicates, quality, warc


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "<p>é</p>", "x" * 20_000_000, "", "<p>é</p>", "<p>é</p>"]
    ids = [5, 2, 3, 4, None, 3, None]
    rows = [(i, f"http://a/ {n}\r\nX: y", h, n, 1) for n, (i, h) in enumerate(zip(ids, html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, row long, sha1 int")
    warc.write_archives(pages, str(tmp_path / "archives"))
    got = sorted(warc.read_archives(spark, str(tmp_path / "archives")).collect(), key=str)

    def line(page_id, text, kind, refers_to=None):
        raw = (text or "").encode()
        return (page_id, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), kind, refers_to)

    want = [line(3, html[0], "response"), *(line(i, html[0], "revisit", 3) for i in (3, 5, None))]
    want += [line(2, "", "response"), line(None, "", "revisit", 2), line(4, html[3], "response")]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_damaged_archives_are_noticed():
    record = warc.record(1, "u", b"payload", warc.digest(b"payload"), None, False)
    assert [r.payload for r in warc.read_records(memoryview(record * 2))] == [b"payload"] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(memoryview(record[:-9])))


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    texts = []
    for base in range(12):
        words = [f"w{base}x{i}" for i in range(120)]
        for copy in range(6):
            changed = list(words)
            for i in random.integers(0, 120, copy):
                changed[i] = f"n{copy}{i}"
            texts.append(" ".join(changed))
    texts += [None, "", "one two", "One  two", "one two three"]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in ((t or "").lower().split() for t in texts)]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and label[i] != label[j]:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, row long, node string")
    got = near_duplicates.group_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(label))
    assert sorted(r["doc_id"] for r in got if r["first"]) == sorted(set(label))
    assert near_duplicates.group_duplicates(docs.where("doc_id < 0")).count() == 0


def test_groups_joined_by_few_pairs_in_large_buckets(spark):
    random = np.random.default_rng(8)
    base, texts = [f"w{i}" for i in range(300)], []
    for group in range(250):
        own = list(base)
        for i in random.choice(60, 14, replace=False):  # unlike those of other groups
            own[i * 5] = f"g{group}x{i}"
        other = own[:-31] + [f"o{group}x{i}" for i in range(31)]  # just similar enough
        texts += [own, [*own, "end"], other, [*other, "end"]]
    docs = spark.createDataFrame([(i, " ".join(t), i) for i, t in enumerate(texts)], "doc_id long, text string, row long")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_duplicates(docs).collect()}
    assert got == {i: i - i % 4 for i in range(len(texts))}


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    texts = []
    for i in range(30):
        words = [f"w{i}x{j}" for j in range(100)]
        texts += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + words[:10] * 20))]
    docs = spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id long, text string, row long")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.group_duplicates(docs).collect()} == {i: i - i % 2 for i in range(60)}


def test_signatures_estimate_probability_jaccard():
    a, b = {i: 1 + i % 3 for i in range(300)}, {i: 1 + i % 2 for i in range(60, 360)}
    true = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in {*a, *b}) for i in a.keys() & b.keys())
    text = np.repeat([0, 1], [len(a), len(b)])
    ids = np.array([*a, *b], np.uint32)
    found = near_duplicates.signatures(text, ids, np.array([*a.values(), *b.values()]), 2, registers=4000)
    assert (found[0] == found[1]).mean() == pytest.approx(true, abs=0.04)


def test_quality_of_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.learn_quality(docs, labels.where("doc_id % 3 != 0"))
    aside = docs.join(labels.where("doc_id % 3 = 0 and quality is not null"), "doc_id")
    rows = aside.select("quality", quality.quality_of(spark, model).alias("score")).collect()
    good, poor = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > p for g in good for p in poor]) > 0.9


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en"), (2, None, None, None)], "doc_id long, text string, source string, lang string")
    model = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.orderBy("doc_id").select(quality.quality_of(spark, model)).collect()] == [1.0, 0.0]


@pytest.fixture(scope="module")
def vectors(spark):
    x = np.random.default_rng(2).integers(-9, 9, (300, 8)).astype(float)
    x[1::5] = x[1]  # ties
    rows = [(i, v.tolist(), i, 0) for i, v in enumerate(x)] + [(7, x[7].tolist(), 300, 0)]
    odd = [(400, None, 400, 0), (401, [None] * 8, 401, 0), (402, [float("nan")] * 8, 402, 0), (403, [1.0], 403, 0)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, row long, rank int"), rows


def _best(rows, query, k):
    scores = [(-float(np.dot(v, query[1])), i) for i, v, row, _ in rows if row != query[2]]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_products_equal_brute_force(vectors):
    df, rows = vectors
    got = cover_tree.highest_products(df, df.where(F.col("vec_id") % 10 == 0), 5).orderBy("query_id", "rank").collect()
    for query in rows[:300:10]:
        assert [(r["vec_id"], r["score"]) for r in got if r["query_id"] == query[0]] == _best(rows, query, 5)
    assert cover_tree.highest_products(df.where("vec_id < 0"), df.where("vec_id < 0")).count() == 0


def test_neighbours_recall(vectors):
    df, rows = vectors
    got = multi_index.neighbours(df, df.where(F.col("vec_id") % 10 == 0), 10).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    want = {(q[0], i) for q in rows[:300:10] for i, _ in _best(rows, q, 10)}
    assert len(found & want) >= 0.9 * len(want)
    assert multi_index.neighbours(df.where("vec_id < 0"), df.where("vec_id < 0")).count() == 0


def test_queries_outside_clusters_have_all_neighbours():
    random = np.random.default_rng(6)
    x = np.concatenate([random.normal(size=16) + random.normal(size=(600, 16)) * 0.01, random.normal(size=(12, 16))])
    longest, rows = np.sqrt((x**2).sum(axis=1).max()), np.arange(612)
    rotation = multi_index.learn_rotation(x, longest)
    radius = multi_index.learn_radius(x, longest, rotation, 20)
    found, _ = multi_index.search(rotation, longest, 20, radius, x[600:], rows[600:], x, rows, rows)
    assert (found >= 0).all()
    few, _ = multi_index.search(rotation, longest, 20, radius, x[600:], rows[600:], x[600:], rows[600:], rows[600:])
    assert ((few >= 0).sum(axis=1) == 11).all()


def test_searches_can_be_counted(spark, sf0001):
    for search in (multi_index.embedding_neighbours, cover_tree.embedding_products):
        found = search(spark, sf0001)
        assert found.count() == len(found.collect()) > 0
