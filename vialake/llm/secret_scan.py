"""Find credentials in texts: by fixed patterns, and by formats inferred from what these find.

Three patterns find values assigned to telling names (``assign``), access keys
(``access``) and long hexadecimal runs (``hex``).  The values they find across
all documents are labelled examples.  For each kind a probabilistic automaton is
inferred from them: the values form a prefix tree, and states whose continuations
don't differ significantly are merged, so that random parts collapse into loops
while fixed prefixes and separators stay.  One more automaton is inferred from
ordinary runs of the same characters.

Every run of characters that could be a credential and overlaps no pattern's match
is then scored by how much likelier a kind's automaton makes it than the ordinary
one.  A run that scores like the labelled values of a kind, and above what ordinary
runs reach, is added as a find of that kind.

Automata are learned from at most ``EXAMPLES`` distinct values of each kind; kinds
with fewer than ``FEWEST`` get none.  Null and empty texts, and tables without
examples, give no added finds; repeated rows are scanned like others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialake.llm.tables import keep
from vialake.sources.tables import read_table

#: Kinds in the order in which finds at the same place are listed.
KINDS = ["assign", "access", "hex"]
ORDINARY = "ordinary"

#: Distinct values that an automaton is learned from, at most and at least.
EXAMPLES = 3_000
FEWEST = 20
#: Examples longer than this teach nothing about a format that shorter ones don't.
LONGEST_EXAMPLE = 200
#: Error probability of the test that keeps two states apart.
ALPHA = 0.05
#: Every so many-th example is kept from the automata, to set the thresholds.
HELD = 4
#: Share of held-back labelled values that score below the threshold, and of ordinary runs above it.
#: Some of the latter are credentials that no pattern finds.
MISSED, UNLABELLED = 0.05, 0.01
#: A format must make a run so many times likelier than ordinary text does, for few runs are credentials.
LIKELIER = 1_000

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: A text without one of these, in lower case, has nothing that ``_ASSIGN`` matches.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SHORTEST_VALUE = 12
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
_ALPHABET = 68  # the characters of a run, and the end
_FINDS = "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"


def pattern_finds(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of what the patterns match, each kind's matches leftmost and apart."""
    small = text.lower()
    named = _ASSIGN.finditer(text) if any(name in small for name in _NAMES) else ()
    found = [("assign", m.start(), m.end(), m[2]) for m in named if len(m[2]) >= _SHORTEST_VALUE]
    found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]


def other_runs(text: str, found: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and text of the runs that could be credentials and overlap no match."""
    taken = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for run in _RUN.finditer(text):
        while at < len(taken) and taken[at][1] <= run.start():
            at += 1
        # Matches of different kinds may overlap, so a few later ones can still end before the run.
        if not any(start < run.end() and end > run.start() for start, end in _until(taken, at, run.end())):
            yield run.start(), run.end(), run[0]


def _until(taken: list[tuple[int, int]], at: int, end: int) -> Iterator[tuple[int, int]]:
    while at < len(taken) and taken[at][0] < end:
        yield taken[at]
        at += 1


class Automaton:
    """A probabilistic automaton over characters, inferred from example values.

    State 0 is the start.  ``visits`` and ``stops`` count how many examples pass
    and end in each state, ``moves`` leads on by character to the next state and
    the number of examples that take it.
    """

    def __init__(self, values: list[str], alpha: float = ALPHA) -> None:
        self.visits, self.stops, self.moves = [0], [0], [{}]
        for value in values:
            self._insert(value)
        self._slack = (0.5 * np.log(2 / alpha)) ** 0.5
        self._merge_states()

    def _insert(self, value: str) -> None:
        state = 0
        self.visits[0] += 1
        for char in value:
            step = self.moves[state].get(char)
            if step is None:
                step = self.moves[state][char] = [len(self.visits), 0]
                self.visits.append(0)
                self.stops.append(0)
                self.moves.append({})
            step[1] += 1
            state = step[0]
            self.visits[state] += 1
        self.stops[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether the examples don't show that ``a`` and ``b`` continue differently, however far both are followed."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            slack = self._slack * (n**-0.5 + m**-0.5)
            if abs(self.stops[a] / n - self.stops[b] / m) > slack:
                return False
            left, right = self.moves[a], self.moves[b]
            for char in left.keys() | right.keys():
                to, other = left.get(char), right.get(char)
                if abs((to[1] if to else 0) / n - (other[1] if other else 0) / m) > slack:
                    return False
                if to and other:
                    pairs.append((to[0], other[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the state that it is merged with, and to those that follow."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.stops[a] += self.stops[b]
            for char, (to, times) in self.moves[b].items():
                own = self.moves[a].get(char)
                if own is None:
                    self.moves[a][char] = [to, times]
                else:
                    own[1] += times
                    pairs.append((own[0], to))

    def _merge_states(self) -> None:
        """Go through the tree from its root, merging each state with a settled one that it is like, else settling it."""
        settled, known = [0], {0}
        while True:
            open_moves = [step for s in settled for step in self.moves[s].values() if step[0] not in known]
            if not open_moves:
                break
            step = max(open_moves, key=lambda s: self.visits[s[0]])
            state = step[0]
            like = next((s for s in settled if self._alike(s, state)), None)
            if like is None:
                settled.append(state)
                known.add(state)
            else:
                step[0] = like
                self._fold(like, state)
        self._keep(settled)

    def _keep(self, settled: list[int]) -> None:
        number = {s: i for i, s in enumerate(settled)}
        self.logs, self.ends, self.unseen = [], [], []
        for s in settled:
            total = self.visits[s] + 0.5 * _ALPHABET
            self.logs.append({c: (number[to], float(np.log((n + 0.5) / total))) for c, (to, n) in self.moves[s].items()})
            self.ends.append(float(np.log((self.stops[s] + 0.5) / total)))
            self.unseen.append(float(np.log(0.5 / total)))
        del self.visits, self.stops, self.moves

    def log_likelihood(self, value: str) -> float:
        """Natural logarithm of the value's probability; a character never seen in a state leaves it there."""
        state, total = 0, 0.0
        for char in value:
            step = self.logs[state].get(char)
            if step is None:
                total += self.unseen[state]
            else:
                state = step[0]
                total += step[1]
        return total + self.ends[state]


@dataclass
class Formats:
    """An automaton and a threshold for each kind with enough examples, and the automaton of ordinary runs."""

    kinds: dict[str, tuple[Automaton, float]]
    ordinary: Automaton | None

    def excess(self, automaton: Automaton, value: str) -> float:
        """By how much ``automaton`` makes the value likelier than ordinary text does, as a logarithm."""
        return automaton.log_likelihood(value) - (self.ordinary.log_likelihood(value) if self.ordinary else 0.0)

    def best(self, value: str) -> tuple[str, float] | None:
        """The kind whose format the value has most clearly, and by how much; none if it has no kind's."""
        scores = [(kind, self.excess(automaton, value), least) for kind, (automaton, least) in self.kinds.items()]
        return max(((kind, score) for kind, score, least in scores if score >= least), key=lambda s: s[1], default=None)


def infer_formats(examples: dict[str, list[str]]) -> Formats:
    """Automata and thresholds from labelled values by kind; those of ``ORDINARY`` are no credentials."""
    split = {k: ([v for i, v in enumerate(vs) if i % HELD], vs[::HELD]) for k, vs in examples.items() if len(vs) >= FEWEST}
    usual, unlabelled = split.pop(ORDINARY, ([], []))
    formats = Formats({}, Automaton(usual) if usual else None)
    for kind, (learned, held) in split.items():
        automaton = Automaton(learned)
        least = np.quantile([formats.excess(automaton, v) for v in held], MISSED)
        if unlabelled:
            others = np.quantile([formats.excess(automaton, v) for v in unlabelled], 1 - UNLABELLED)
            least = max(least, others, np.log(LIKELIER))
        formats.kinds[kind] = (automaton, float(least))
    return formats


def examples_of(text: str | Column) -> Column:
    """``kind`` and ``value`` of each text's labelled credentials and ordinary runs."""

    def examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for t in texts:
                found = pattern_finds(t.as_py() or "")
                values = {(kind, value) for kind, _, _, value in found}
                values |= {(ORDINARY, run) for _, _, run in other_runs(t.as_py() or "", found)}
                rows.append([{"kind": k, "value": v} for k, v in values if len(v) <= LONGEST_EXAMPLE])
            yield pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    return F.arrow_udf(examples, "array<struct<kind: string, value: string>>")(text)


def learn_formats(docs: DataFrame) -> Formats:
    """Infer formats from what the patterns find in the column ``text`` of all ``docs``."""
    found = keep(docs.select(F.inline(examples_of("text"))).distinct(), "credential_examples")
    examples = {}
    for kind in [*KINDS, ORDINARY]:
        some = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES)
        examples[kind] = [r["value"] for r in some.collect()]
    return infer_formats(examples)


def finds_of(spark: SparkSession, formats: Formats, text: str | Column = "text") -> Column:
    """The finds in each text: ``kind``, ``start`` and ``end`` in characters, whether a pattern made it, else its ``score``.

    They are in order of ``start``, then of the kinds.  A null text has none.
    """
    shared = spark.sparkContext.broadcast(formats)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("score", pa.float64())]
        for texts in batches:
            rows = []
            for t in texts:
                text = t.as_py() or ""
                found = pattern_finds(text)
                finds = [(kind, start, end, True, None) for kind, start, end, _ in found]
                for start, end, run in other_runs(text, found):
                    if best := shared.value.best(run):
                        finds.append((best[0], start, end, False, best[1]))
                finds.sort(key=lambda f: (f[1], KINDS.index(f[0])))
                rows.append([dict(zip(("kind", "start", "end", "base", "score"), f)) for f in finds])
            yield pa.array(rows, pa.list_(pa.struct(fields)))

    return F.arrow_udf(scan, _FINDS)(text)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the whole table ``documents``: ``doc_id``, the pattern's finds by kind and their digest, and all ``spans``."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", finds_of(spark, learn_formats(docs)).alias("finds"))
    base = F.filter("finds", lambda f: f["base"])

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(finds: Column) -> Column:
        return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("finds")).alias("spans"),
    )
