"""Byte-pair encoding of whole texts and decoding of the ids.

The vocabulary is read from a tokenizer description in JSON whose texts are
lower-cased, split at white space and encoded word by word, with a suffix
marking the end of a word.  A word's parts and the merge ranks of adjacent
parts are held in contiguous arrays: the smallest rank is looked up by a scan,
its boundary deleted and the two neighbouring ranks refreshed.  Short words of
the same length are merged together, a row of one array each; words too long
for repeated scans keep their ranks in a heap, with the same result.

Null texts count as empty; an empty text has no ids and decodes to "".
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from vialake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words of more bytes than this are merged with a heap.
SHORT_WORD = 64
#: Encoded words that a Python worker remembers before it starts afresh.
CACHED_WORDS = 200_000
#: Characters of text that are encoded together.
BLOCK_CHARACTERS = 500_000

_NO_RANK = np.iinfo(np.int32).max
#: White space by Unicode, which leaves out the four separators that str.split also takes.
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_EXTRA_SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder built from the text of a tokenizer JSON file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocab: dict[str, int] = dict(model["vocab"])
        suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in characters], np.int64)
        merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merges.setdefault(vocab[left] << 32 | vocab[right], (rank, vocab[left + right]))
        self.merges = merges
        # The same pairs for searches of many at once; the last entry is never found.
        self.pairs = np.array([*sorted(merges), np.iinfo(np.int64).max])
        self.pair_ranks = np.array([*(merges[p][0] for p in self.pairs[:-1].tolist()), _NO_RANK], np.int32)
        self.merged = np.array([i for _, i in merges.values()], np.int64)  # by rank
        self.by_rank = {rank: i for rank, i in merges.values()}
        if len(self.by_rank) != len(model["merges"]):
            raise ValueError("the tokenizer lists a merge twice")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NO_RANK)

    def _merge_scan(self, words: list[bytes]) -> list[bytes]:
        """Ids, as little-endian 32-bit integers, of words that all have the same number of bytes."""
        n, length = len(words), len(words[0])
        raw = np.frombuffer(b"".join(words), np.uint8).reshape(n, length)
        parts = self.inner[raw]
        parts[:, -1] = self.last[raw[:, -1]]
        ranks = np.full((n, length), _NO_RANK, np.int32)  # ranks[:, i]: of the boundary after part i
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        sizes = np.full(n, length)
        done = np.zeros((n, length), "<u4")
        rows = np.arange(n)  # the words still being merged
        columns = np.arange(length)
        while True:
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            best = ranks[line, at]
            ended = best == _NO_RANK
            if ended.any():
                done[rows[ended]] = parts[ended]
                going = ~ended
                rows, parts, ranks, at, best = rows[going], parts[going], ranks[going], at[going], best[going]
                line = np.arange(len(rows))
            if not len(rows):
                break
            # Delete the boundary: what stands behind it moves up by one.
            behind = columns[:-1] > at[:, None]
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(behind | (columns[:-1] == at[:, None]), ranks[:, 1:], ranks[:, :-1])
            parts[line, at] = self.merged[best]
            sizes[rows] -= 1
            # Refresh the ranks on either side of the merged part.
            left = at > 0
            i, j = line[left], at[left]
            ranks[i, j - 1] = self._ranks(parts[i, j - 1], parts[i, j])
            right = at + 1 < sizes[rows]
            i, j = line[right], at[right]
            ranks[i, j] = self._ranks(parts[i, j], parts[i, j + 1])
        flat, ends = done.tobytes(), (np.arange(n) * length + sizes) * 4
        return [flat[i * length * 4 : end] for i, end in enumerate(ends.tolist())]

    def _merge_heap(self, word: bytes) -> bytes:
        parts = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.last[word[-1]])]
        n = len(parts)
        after = [*range(1, n), -1]
        before = [*range(-1, n - 1)]

        def boundary(i: int):
            j = after[i]
            found = self.merges.get(parts[i] << 32 | parts[j]) if j >= 0 else None
            return found and (found[0], i, parts[i], parts[j], found[1])

        heap = [b for b in map(boundary, range(n)) if b]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = merged, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (b := boundary(k)):
                    heapq.heappush(heap, b)
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, as little-endian 32-bit integers."""
        same_length: defaultdict[int, list[str]] = defaultdict(list)
        for word in words:
            same_length[len(word.encode("utf-8"))].append(word)
        ids: dict[str, bytes] = {}
        for length, group in same_length.items():
            raw = [w.encode("utf-8") for w in group]
            ids.update(zip(group, self._merge_scan(raw) if length <= SHORT_WORD else map(self._merge_heap, raw)))
        return ids

    def _runs(self, text: str) -> list[str]:
        """The normalised text's runs of characters without white space; special tokens start with a space."""
        if any(s in text for s in self.special):
            parts = self.specials.split(text)
            return [r for p in parts for r in ([" " + p] if p in self.special else self._plain_runs(p))]
        return self._plain_runs(text)

    @staticmethod
    def _plain_runs(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # One character at a time, so that a capital sigma ending a word isn't a special case.
        text = text.replace("\u03a3", "\u03c3").lower()
        if any(c in text for c in _EXTRA_SEPARATORS):
            return [r for r in _SPACE.split(text) if r]
        return text.split()

    def _encode_runs(self, runs: set[str]) -> dict[str, bytes]:
        plain = {r for r in runs if r.isalpha()}  # a single word each
        special = {r for r in runs if r[0] == " "}
        mixed = {r: self.words.findall(r) for r in runs - plain - special}
        encoded = self.encode_words(plain.union(*mixed.values()))
        ids = {r: encoded[r] for r in plain}
        ids.update((r, b"".join(map(encoded.__getitem__, words))) for r, words in mixed.items())
        ids.update((r, np.array([self.special[r[1:]]], "<u4").tobytes()) for r in special)
        return ids

    def _encode_block(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        runs = [self._runs(t) if t else [] for t in texts]
        found = [list(map(self.cache.get, r)) for r in runs]
        missing = {run for r, f in zip(runs, found) for run, ids in zip(r, f) if ids is None}
        if missing:
            new = self._encode_runs(missing)
            for r, f in zip(runs, found):
                if None in f:
                    f[:] = [new[run] if ids is None else ids for run, ids in zip(r, f)]
            if len(self.cache) + len(new) > CACHED_WORDS:
                self.cache.clear()
            self.cache.update((run, ids) for run, ids in new.items() if len(run) <= SHORT_WORD)
        for f in found:
            yield np.frombuffer(b"".join(f), "<u4")

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; texts are encoded in blocks of bounded size."""
        block: list[str | None] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text or "") + 100
            if size >= BLOCK_CHARACTERS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def encode(self, text: str | None) -> list[int]:
        return next(self.encode_all([text])).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` joined by spaces, as the description names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


_LOADED: dict[str, WordBpe] = {}


def load(description: str) -> WordBpe:
    """The encoder of a description, kept with its cache for the worker's next tasks."""
    key = hashlib.sha1(description.encode("utf-8")).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = WordBpe(description)
    return _LOADED[key]


def read_description(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text that they decode to, a row for each row of ``docs``."""
    description = spark.sparkContext.broadcast(read_description(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(description.value)
        for batch in batches:
            ids = [i.astype(np.int32) for i in bpe.encode_all(map(pa.StringScalar.as_py, batch.column("text")))]
            decoded = pa.array([bpe.decode(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), decoded], ["doc_id", "ids", "decoded"]
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def round_trip_digests(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded text.

    ``ids_sha256`` covers the decimal ids joined by one space and
    ``decoded_sha256`` the decoded text in UTF-8, both in lowercase hex.  The
    digests are taken where the ids are made, so that these never leave the task.
    """
    description = spark.sparkContext.broadcast(read_description(tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(description.value)
        decimal = [str(i) for i in range(len(bpe.tokens))]
        sha = hashlib.sha256
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for array in bpe.encode_all(map(pa.StringScalar.as_py, batch.column("text"))):
                ids = array.tolist()
                counts.append(len(ids))
                encoded.append(sha(" ".join(map(decimal.__getitem__, ids)).encode("ascii")).hexdigest())
                decoded.append(sha(bpe.decode(ids).encode("utf-8")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``; see :func:`round_trip_digests`."""
    return round_trip_digests(spark, read_table(spark, folder, "documents"), tokenizer_path())
