"""Credential search. All credentials here are made up for the tests."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from vialake.llm import secret_scan


def _key(rng):
    return "sk_live_" + "".join(rng.choices(string.ascii_letters + string.digits, k=24))


def _words(rng, n):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 16))) for _ in range(n))


def _plain(text):
    """The patterns' finds, written with no shortcuts."""
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_patterns_equal_plain_search(spark):
    texts = [
        None,
        "",
        "é😀 Token = 'abcdefghijkl' token: secret: abcdefghijklmnop",
        "toKen=abcdefghijklmn api_KEY:aaaaaaaaaaaaaaaaaaaa",  # a sign that only looks like a k
        "AKIAAKIA0123456789 AKIA0123456789ABC x" + "0123456789abcdef" * 5000,
        "secret=" + "x=" * 50_000,
        "password=short token==aaaaaaaaaaaaaaaa",
    ] * 2
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, finds string, kind int")
    formats = secret_scan.learn_formats(docs)
    finds = docs.select("doc_id", F.inline(secret_scan.finds_of(spark, formats))).where("base").collect()
    for i, text in enumerate(texts):
        got = ",".join(f"{r['kind']}:{r['start']}:{r['end']}" for r in finds if r["doc_id"] == i)
        assert got == _plain(text or "")


def test_inferred_format_finds_keys_without_a_name(spark):
    rng = random.Random(5)
    labelled = [f"{_words(rng, 30)} token = '{_key(rng)}' {_words(rng, 30)} see www.example.com" for _ in range(300)]
    unnamed = [f"{_words(rng, 20)} {_key(rng)} {_words(rng, 20)}" for _ in range(50)]
    clean = [_words(rng, 60) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(labelled + unnamed + clean)], "doc_id int, text string")
    formats = secret_scan.learn_formats(docs)
    added = docs.select("doc_id", "text", F.inline(secret_scan.finds_of(spark, formats))).where("not base").collect()
    right = [r for r in added if r["text"][r["start"] : r["end"]].startswith("sk_live_")]
    assert len(right) >= 45 and len(added) - len(right) <= 2
    assert {r["kind"] for r in right} == {"assign"}


def test_automaton_keeps_prefixes_and_merges_random_parts():
    rng = random.Random(1)
    automaton = secret_scan.Automaton([_key(rng) for _ in range(500)])
    assert 8 <= len(automaton.ends) <= 60  # the tree has over 12,000 states
    assert automaton.log_likelihood(_key(rng)) > automaton.log_likelihood("sk_test_" + _key(rng)[8:]) + 3


def test_whole_tables(spark, odd, tmp_path):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    got = secret_scan.scan_documents(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in got.collect():
        want = _plain(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert r["n_assign"] + r["n_access"] + r["n_hex"] == (want.count(",") + 1 if want else 0)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert secret_scan.scan_documents(spark, str(tmp_path)).count() == 0
