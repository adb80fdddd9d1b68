"""Encoding, packing, token files and language-model scores of small made-up texts."""

import math
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from conftest import data_dir
from pyspark.sql import functions as F
from vialake.llm import bpe, language, lm_scoring, packing, token_files

DOCS = "doc_id long, text string, ids string"
TEXTS = [None, "", " \n", "It's the the 42nd <|endoftext|> Straße!", "ΑΣ é\x1cx", "abcthe" * 900, "a b\tc " * 3000, "the"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(7, "the", None), (None, "no id", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.tokenizer_path())


def test_encoding_equals_the_tokenizers_library(spark, docs, reference):
    rows = {r["doc_id"]: r for r in bpe.encode_texts(spark, docs, bpe.tokenizer_path()).collect()}
    for i, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_token_files_count_across_blocks(spark, docs, reference, tmp_path):
    end = token_files.write_token_files(spark, docs, bpe.tokenizer_path(), str(tmp_path / "files"))
    for block in (1, 7, 1 << 20):
        blocks = token_files.read_blocks(spark, str(tmp_path / "files/content=tokens"), end, block)
        counts = token_files.count_tokens(blocks)
        listed = token_files.read_document_list(spark, str(tmp_path / "files/content=documents"))
        got = Counter((r["doc_id"], r["n_tokens"]) for r in listed.join(counts, ["file", "nth"]).collect())
        want = Counter((r["doc_id"], len(reference.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect())
        assert got == want


def test_token_files_have_a_bounded_size(spark, docs, tmp_path):
    path = tmp_path / "files"
    end = token_files.write_token_files(spark, docs.coalesce(1), bpe.tokenizer_path(), str(path), file_bytes=100)
    sizes = [f.stat().st_size for f in path.glob("content=tokens/part-*")]
    counts = token_files.count_tokens(token_files.read_blocks(spark, f"{path}/content=tokens", end, 7))
    got = token_files.read_document_list(spark, f"{path}/content=documents").join(counts, ["file", "nth"]).collect()
    longest = 2 * max(r["n_tokens"] + 1 for r in got)
    assert len(sizes) > 2 and max(sizes) < 100 + longest and len(got) == docs.count()


def test_pieces_fill_sequences_without_gaps(spark, docs, reference):
    rows = packing.packed_pieces(spark, docs, bpe.tokenizer_path()).collect()
    want = Counter()
    for r in docs.collect():
        ids = reference.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 4096):
            part = np.array(ids[start : start + 4096], "<u4")
            want[(r["doc_id"], start // 4096, start, len(part), zlib.crc32(part.tobytes()))] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(places[-1]) <= 4096


def _fewest(items, capacity):
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= capacity:
                place(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_plans_are_as_short_as_brute_force():
    random = np.random.default_rng(5)
    for _ in range(150):
        items = random.integers(1, 21, random.integers(1, 9)).tolist()
        plan = packing.plan_sequences(dict(Counter(items)), 20)
        used = Counter(x for f in plan for x in f.lengths * f.sequences)
        assert used == Counter(items) and all(sum(f.lengths) <= 20 for f in plan)
        assert sum(f.sequences for f in plan) == _fewest(sorted(items, reverse=True), 20)
    for _ in range(25):
        items = random.integers(8, 60, 12).tolist()
        assert sum(f.sequences for f in packing.plan_sequences(dict(Counter(items)), 100)) == _fewest(sorted(items, reverse=True), 100)
    assert sum(f.sequences for f in packing.plan_sequences(dict(Counter([50, 41, 39, 35, 35, 30, 27, 23, 20])), 100)) == 3
    assert packing.plan_sequences({}, 20) == []


def test_base_score_follows_its_formula_and_scores_are_probabilities(spark):
    rows = [(1, "The cat sat", False), (2, "the\tdog", False), (3, None, False), (4, "the cow", True), (None, "", True), (1, "the", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    counts = Counter(w for _, t, aside in rows if not aside for w in [*(t or "").lower().split(), "."])
    n, v = sum(counts.values()), len(counts)
    want = Counter()
    for i, text, aside in rows:
        words = [*(text or "").lower().split(), "."]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        want[(i, aside, len(words), sum(counts[w] > 0 for w in words), n, round(base, 6))] += 1
    got = lm_scoring.score_texts(docs).collect()
    assert Counter((*tuple(r)[:5], round(r["base_score"], 6)) for r in got) == want
    assert all(-1000 < r["score"] < 0 for r in got)


def test_probabilities_of_a_byte_add_up_to_one():
    random = np.random.default_rng(1)
    counts = random.integers(0, 5, (len(lm_scoring.ORDERS), 2, lm_scoring.SLOTS)).astype(np.float32)
    weights = np.full((lm_scoring._GATES, len(lm_scoring.ORDERS)), 0.3, np.float32)
    model = lm_scoring.BitModel(counts, weights)
    before = int.from_bytes(b"e cat ") << 8
    scores = model.run_scores(np.arange(before, before + 256, dtype=np.uint64))
    assert (10**scores).sum() == pytest.approx(1, abs=1e-4)


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(i, "the cat sat on the mat", False) for i in range(20)] + [(20, "the cat sat on the mat", True), (21, "mat the on sat cat the", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs).collect()}
    assert scores[20] == pytest.approx(scores[0]) and scores[20] > scores[21] + 3


def test_held_out_texts_score_better_than_by_word_counts(spark):
    # Unlike the model, word counts give unseen words without spelling them, so a small corpus would favour them.
    found = lm_scoring.score_corpus(spark, f"{data_dir()}/sf0.1").where("held_out").collect()
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)


def test_the_word_so_far_ends_at_a_space():
    runs = np.array([int.from_bytes(t) for t in (b"a cats", b"cat s", b"cat  ", b"wordings", b"\0\0as")], np.uint64)
    want = [int.from_bytes(t) for t in (b"cat", b"", b"", b"ording", b"a")]
    assert lm_scoring.word_so_far(runs).tolist() == want


def test_remembered_runs_do_not_change_scores():
    random = np.random.default_rng(4)
    counts = random.integers(0, 5, (len(lm_scoring.ORDERS), 2, lm_scoring.SLOTS)).astype(np.float32)
    model = lm_scoring.BitModel(counts, np.full((lm_scoring._GATES, len(lm_scoring.ORDERS)), 0.3, np.float32))
    texts = [[b"ab", b"c"], [], [b"c", b"ab"], [b"ab", b"c"]]
    few = np.full(5, ~np.uint64(0)), np.zeros(5)
    got = [model.text_scores(texts, *few) for _ in range(3)]
    want = [sum(model.run_scores(run).sum() for run, _ in lm_scoring.runs([t])) for t in texts]
    assert np.allclose(got, [want] * 3)


def test_scoring_takes_little_memory():
    random = np.random.default_rng(5)
    counts = np.ones((len(lm_scoring.ORDERS), 2, lm_scoring.SLOTS), np.float16)
    model = lm_scoring.BitModel(counts, np.full((lm_scoring._GATES, len(lm_scoring.ORDERS)), 0.3, np.float32))
    model.run_scores(np.zeros(1, np.uint64))
    remembered = np.full(1000, ~np.uint64(0)), np.zeros(1000)
    # Made up for the test: random letters, so that nearly all runs are new.
    text = [bytes(w) for w in random.integers(97, 123, (80_000, 6), np.uint8)]
    tracemalloc.start()
    model.text_scores([text], *remembered)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45e6


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.identify_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 100 and sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)


def test_languages_of_odd_texts(spark):
    schema = "doc_id long, text string, lang string, score int"
    rows = [(1, "the cat and the dog", "en", 1), (2, "le chat et le chien", "fr", 1), (3, None, "en", 1), (4, "12 !", None, 1), (5, "chienne", None, 1)]
    docs = spark.createDataFrame(rows, schema)
    model = language.learn_languages(docs)
    got = {r[0]: tuple(r[1]) for r in docs.select("doc_id", language.language_of(spark, model)).collect()}
    assert got[3] == got[4] == ("und", 0.0) and (got[1][0], got[2][0], got[5][0]) == ("en", "fr", "fr")
    assert language.learn_languages(docs.where("lang is null")).predict("the") == ("und", 0.0)


def test_texts_in_no_learned_language_are_dropped(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    # Made up for the test: unlearned languages and gibberish.
    odd = ["кошка спит на стуле", "kissa nukkuu tuolilla ja nainen lukee uutta kirjaa", "xqz vkjw qqpf zzxk wvvq jhgx", "12 !", None]
    rows = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    kept = {r[0] for r in corpus_pipeline.recognised_language(spark, docs.unionAll(rows), "").select("doc_id").collect()}
    clean = {r[0] for r in docs.where("lang is not null and text rlike '[a-z]'").select("doc_id").collect()}
    assert clean <= kept and not kept & {-1 - i for i in range(len(odd))}


def test_usual_fit_is_the_mean_over_all_labelled_texts(spark):
    texts = ["the cat and the dog", "the hat", "that cat zqx", "a dog sat", "the vwk", "cats and dogs"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    fits = [r["fit"] for r in language.with_fit(spark, docs, language.learn_languages(docs.where("doc_id < 2"))).collect()]
    assert len(set(fits)) > 1 and np.mean([f for f in fits if f > 0]) == pytest.approx(1)


def test_fit_is_measured_for_few_texts_at_a_time(spark, monkeypatch):
    def batch_size(*_):
        def size(texts):
            shares = pa.array([float(len(texts))] * len(texts))
            return pa.StructArray.from_arrays([pa.array(["und"] * len(texts)), shares], ["lang_pred", "share"])

        return F.arrow_udf(size, "struct<lang_pred: string, share: double>")("text")

    monkeypatch.setattr(language, "common_share_of", batch_size)
    texts = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "'a' as text", "'en' as lang")
    assert language.with_fit(spark, texts, None).agg(F.max("fit")).first()[0] == 1000


def test_empty_tables(spark, docs):
    none, path = docs.where("doc_id < 0"), bpe.tokenizer_path()
    assert bpe.round_trip_digests(spark, none, path).count() == 0
    assert packing.packed_pieces(spark, none, path).count() == 0
    assert token_files.count_document_tokens(spark, none, path).count() == 0
    from pyspark.sql import functions as F

    assert lm_scoring.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_languages_equal_a_plain_version(spark):
    texts = [("a", "the cat and the hat sat on that mat"), ("b", "el gato y la gata están en la mata"), ("a", "then the cat"), ("b", "la gata")]
    model = language.learn_languages(spark.createDataFrame(texts, "lang string, text string"))
    table = dict(zip(model.rows, model.logs[list(model.rows.values())]))

    def plain(text):
        total, letters = np.zeros(2), "".join(c if c.isalpha() else " " for c in text.lower())
        for word in letters.split():
            if word in table:
                total += table[word]
                continue
            for n in (4, 3, 2, 1):
                marked = f"<{word}>" if n > 1 else word
                known = [table[g] for i in range(len(marked) - n + 1) if (g := " " + marked[i : i + n]) in table]
                if known:
                    total += np.mean(known, axis=0)
                    break
        return ["a", "b"][int(total.argmax())] if letters.split() else "und", 1 / np.exp(total - total.max()).sum() if letters.split() else 0

    odd = ["½ ² ⅷ 12_3", "m² gat½cat", "thecatthatsat " * 30_000, "z" * 250 + "gato" * 100_000, "Gata the, el hat", ""]
    for text in [*odd, *(t for _, t in texts)]:
        got = model.predict(text)
        assert got[0] == plain(text)[0] and got[1] == pytest.approx(plain(text)[1])


def test_counts_merge_in_little_memory():
    random = np.random.default_rng(5)
    lists = [np.unique(random.integers(0, 1 << 40, n).astype(np.uint64)) for n in (1_000_000, 50_000)]
    lists[1] = np.unique(np.concatenate([lists[1], lists[0][::100], [np.uint64(1 << 41)]]))
    times = [random.integers(1, 9, len(x)) for x in lists]
    want = Counter(dict(zip(lists[0].tolist(), times[0].tolist()))) + Counter(dict(zip(lists[1].tolist(), times[1].tolist())))
    tracemalloc.start()
    found, added = lm_scoring.merge_counts(lists[0], times[0], lists[1], times[1])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == sorted(want) and added.tolist() == [want[x] for x in sorted(want)]
    assert peak < 1.5 * (found.nbytes + added.nbytes)


def test_packing_runs_one_python_worker_a_task(spark, monkeypatch):
    plans = []
    write = packing.keep
    monkeypatch.setattr(packing, "keep", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, name))
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    assert packing.packed_pieces(spark, docs, bpe.tokenizer_path()).count() == 2
    assert [p.count("MapInArrow") for p in plans] == [1] * len(plans)
