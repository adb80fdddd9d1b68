"""Token alignment against a byte-by-byte version."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vialake.llm import token_alignment
from vialake.llm.bpe import tokenizer_path


def _plain(texts):
    """Rows of whole texts, aligned by walking along their bytes."""
    a = Tokenizer.from_file(tokenizer_path(name=token_alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name=token_alignment.PIECE_TOKENIZER))
    byte_of = {c: i for i, c in enumerate(token_alignment.byte_characters())}

    def b_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        sides = []
        if text:
            x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            sides = [[(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in x], [(i, b_bytes(i)) for i in y]]
        if not sides or any(b"".join(t for _, t in side) != raw for side in sides):
            rows.append(None)
            continue
        over = [[(i, n) for n, (i, t) in enumerate(side) for _ in t] for side in sides]  # the token over each byte
        links = sorted(set(zip(*over)))
        groups, start = [], 0
        for end in range(1, len(raw) + 1):
            if end == len(raw) or all(o[end] != o[end - 1] for o in over):
                groups.append("|".join(",".join(str(i) for i, _ in dict.fromkeys(o[start:end])) for o in over))
                start = end
        rows.append((len(sides[0]), len(sides[1]), groups, [(i, j) for (i, _), (j, _) in links]))
        counts.update(rows[-1][3])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = row
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append((n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest))
    return out


TEXTS = [
    None,
    "",
    " ",
    "x ",
    "  two  spaces\n and\r\n lines \t　 end  ",
    "It's <|endoftext|> <s> </s> <unk> <0x41> plain",
    "▁ looks like a space",
    "naïve 你好 \U0001f600 é ﬁ \x00 \x1c \x85 x",
    "a" * 3000 + " " * 500 + "0123456789" * 300,
    "the same words, the same words",
    "the same words, the same words",
]


@pytest.mark.parametrize("pairs", [3_000_000, 50])
def test_equal_to_plain_version(spark, tmp_path, monkeypatch, odd, pairs):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    texts = TEXTS + ([r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").limit(300).collect()] if pairs > 50 else [])
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, row int")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_documents(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == _plain(texts)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.align_documents(spark, str(tmp_path)).count() == 0
