"""Secret scans: fixed patterns, and formats learned from the credentials they find.

The patterns find credentials of known kinds. From a bounded sample of them a
probabilistic automaton is inferred for each kind: a prefix tree of all
strings whose states are merged when their continuations are statistically
compatible. Every other token of a text that looks like a credential is then
scored by how likely the automata are to produce it, against how likely its
characters follow each other in the ordinary words and numbers of all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.bytestrings import parts
from meteoflow.sources.tables import materialize

#: The kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = re.compile(rb"password|passwd|secret|token|api_?key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that the automata judge: long runs of credential characters with a digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")

#: Distinct credentials of each kind that an automaton is inferred from, at most.
TRAINING_STRINGS = 1_500
#: How far the mean log-likelihood of a character, in nats, must lie above that of ordinary text.
LEAST_ADVANTAGE = 0.3
#: How likely a new word or number starts at a character of a long ordinary token.
NEW_WORD = 0.2
#: Characters of words, numbers and credentials; their places from 1 on number them, and 0 is any other character.
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_KINDS_OF_CHARACTER = len(_CHARACTERS) + 1
_NUMBERS = np.array([_CHARACTERS.find(chr(i)) + 1 for i in range(256)])
#: Words and numbers are shorter than this; candidates are not.
_LONG = 16
#: `pairs` is set in one row of a batch, for the whole batch.
FOUND_SCHEMA = "doc_id long, kinds array<string>, starts array<int>, ends array<int>, texts array<string>, pairs array<long>"

#: Character classes that the automata read, with their sizes; any other character is its own class.
_CLASSES = {**dict.fromkeys("0123456789", ("digit", 10)), **dict.fromkeys("abcdef", ("hex", 6)),
            **dict.fromkeys("ghijklmnopqrstuvwxyz", ("lower", 20)), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", ("upper", 26))}
_END = ("end", 1)


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of the fixed patterns, leftmost and without overlaps in a kind."""
    found = []
    if _ASSIGN_WORDS.search(text.encode(errors="replace").lower()):
        found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]


def find_tokens(text: str) -> list[tuple[str, int, int, str]]:
    """The base spans, and as kind "format" every candidate token that no base span touches."""
    if not any(digit in text for digit in "0123456789"):
        return base_spans(text)
    base = base_spans(text)
    free = [("format", *m.span(), m[0]) for m in _CANDIDATE.finditer(text)]
    return base + [x for x in free if not any(x[1] < end and start < x[2] for _, start, end, _ in base)]


def ordinary_pairs(text: str, spans: list[tuple[str, int, int, str]]) -> np.ndarray:
    """How often each character follows each other one in the words and numbers of a text outside the spans."""
    numbers = _NUMBERS[np.frombuffer(f" {text} ".encode("ascii", "replace"), np.uint8)]
    for _, start, end, _ in spans:
        numbers[start + 1:end + 1] = 0
    gaps = np.flatnonzero(numbers == 0)
    for i in np.flatnonzero(np.diff(gaps) > _LONG):
        numbers[gaps[i]:gaps[i + 1]] = 0
    return np.bincount(numbers[:-1] * _KINDS_OF_CHARACTER + numbers[1:], minlength=_KINDS_OF_CHARACTER**2)


@dataclass(slots=True)
class _State:
    """A state of the prefix tree. Below a state that one string alone reaches, the tree is that string's rest."""

    count: int = 0
    next: dict = field(default_factory=dict)  # class -> [count, state]
    rest: tuple[str, int] | None = None  # a string and the place where its rest starts

    def unfold(self) -> None:
        """Turn the first character of the rest into a step."""
        if self.rest:
            (string, at), self.rest = self.rest, None
            self._step(string, at)

    def _step(self, string: str, at: int) -> _State | None:
        """Count the character at a place, or the end, and return the next state if it has other strings too."""
        symbol = _CLASSES.get(string[at], (string[at], 1)) if at < len(string) else _END
        if symbol in self.next:
            self.next[symbol][0] += 1
            return self.next[symbol][1]
        self.next[symbol] = [1, _State(1, rest=(string, at + 1)) if at < len(string) else None]
        return None

    def add(self, string: str, at: int = 0) -> None:
        """Count the rest of a string below this state."""
        state = self
        while state is not None:
            state.unfold()
            state.count += 1
            state = state._step(string, at)
            at += 1


def _compatible(a: _State, b: _State, looseness: float) -> bool:
    """Whether no continuation of two states differs by more than chance allows (Hoeffding's bound)."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if not a.count or not b.count or a.rest or b.rest:  # a single string differs from nothing by more than chance
            continue
        bound = looseness * (a.count**-0.5 + b.count**-0.5)
        for symbol in a.next.keys() | b.next.keys():
            x, y = a.next.get(symbol, (0, None)), b.next.get(symbol, (0, None))
            if abs(x[0] / a.count - y[0] / b.count) > bound:
                return False
            if x[1] and y[1] and x[1] is not y[1]:
                pairs.append((x[1], y[1]))
    return True


def _fold(a: _State, b: _State) -> None:
    """Add the tree below b to a."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if b.rest:
            a.add(*b.rest)
            continue
        a.unfold()
        a.count += b.count
        for symbol, (count, state) in b.next.items():
            if symbol not in a.next:
                a.next[symbol] = [count, state]
            else:
                a.next[symbol][0] += count
                if state is not None:
                    pairs.append((a.next[symbol][1], state))


class Automaton:
    """A probabilistic automaton, as rows of {class: (log-probability of one character, next state)}.

    A class that only other states have seen counts as one more string and
    leads back to the start, so that one rare character does not rule a token
    out. A class that no string holds does.
    """

    def __init__(self, strings: list[str], significance: float = 0.05) -> None:
        root = _State()
        for string in strings:
            root.add(string)
        looseness = math.sqrt(0.5 * math.log(2 / significance))
        kept, frontier = [root], [(root, symbol) for symbol in root.next]
        while frontier:
            frontier.sort(key=lambda x: (-x[0].next[x[1]][0], str(x[1])))
            parent, symbol = frontier.pop(0)
            state = parent.next[symbol][1]
            if state is None or any(state is k for k in kept):
                continue
            same = next((k for k in kept if _compatible(k, state, looseness)), None)
            if same is None:
                kept.append(state)
                frontier += [(state, s) for s in state.next]
            else:
                parent.next[symbol][1] = same
                _fold(same, state)
                frontier = [(k, s) for k in kept for s, (_, to) in k.next.items() if to is not None and not any(to is x for x in kept)]
        number = {id(state): i for i, state in enumerate(kept)}
        totals = [1 + sum(x[0] for x in k.next.values()) for k in kept]
        self.rows = [{s: (math.log(n / total / s[1]), number.get(id(to), -1)) for s, (n, to) in k.next.items()}
                     for k, total in zip(kept, totals)]
        self.unseen = [(-math.log(total * _KINDS_OF_CHARACTER), 0) for total in totals]
        self.classes = {symbol for row in self.rows for symbol in row}

    def likelihood(self, string: str) -> float:
        """Mean log-likelihood of a character and the end; minus infinity if the string is impossible."""
        total, state = 0.0, 0
        for c in string:
            symbol = _CLASSES.get(c, (c, 1))
            if symbol not in self.classes:
                return -math.inf
            step = self.rows[state].get(symbol, self.unseen[state])
            total, state = total + step[0], step[1]
        return (total + self.rows[state].get(_END, self.unseen[state])[0]) / (len(string) + 1)


class OrdinaryText:
    """How likely characters follow each other in words and numbers, from counts of pairs.

    Long tokens are often several words and numbers, so a new one can start anywhere.
    """

    def __init__(self, pairs: np.ndarray) -> None:
        counts = np.reshape(pairs, (_KINDS_OF_CHARACTER, _KINDS_OF_CHARACTER))[:, 1:]
        first = (counts[0] + 1) / (counts[0] + 1).sum()
        steps = (counts + first) / (counts.sum(axis=1, keepdims=True) + 1)
        self._steps = np.log((1 - NEW_WORD) * steps + NEW_WORD * first)

    def likelihood(self, string: str) -> float:
        """Mean log-likelihood of a character. In a number all digits are equally likely."""
        if string.isdigit():
            return -math.log(10)
        numbers = _NUMBERS[np.frombuffer(string.encode("ascii", "replace"), np.uint8)]
        return float(self._steps[np.r_[0, numbers[:-1]], numbers - 1].mean())


@dataclass(frozen=True)
class Formats:
    """An automaton for each kind of credential, and what they are compared with."""

    credentials: tuple[Automaton, ...] = ()
    ordinary: OrdinaryText = OrdinaryText(np.zeros(_KINDS_OF_CHARACTER**2))

    def known(self, text: str) -> bool:
        """Whether a token is likelier a credential than ordinary text."""
        best = max((a.likelihood(text) for a in self.credentials), default=-math.inf)
        return best >= self.ordinary.likelihood(text) + LEAST_ADVANTAGE

    def spans(self, kinds: list[str], starts: list[int], ends: list[int], texts: list[str]) -> list[tuple[int, int, int]]:
        """(start, number of the kind, end) in order: every base span, and the tokens that are likely credentials."""
        return sorted((start, KINDS.index(kind), end) for kind, start, end, text in zip(kinds, starts, ends, texts)
                      if kind != "format" or self.known(text))


def find_all(documents: DataFrame) -> DataFrame:
    """Base spans and candidate tokens of every row, and the pairs of characters around them, computed once."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pairs = [], np.zeros(_KINDS_OF_CHARACTER**2, np.int64)
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = find_tokens(text)
                pairs += ordinary_pairs(text, spans)
                rows.append(list(zip(*spans)) or [(), (), (), ()])
            kinds, starts, ends, texts = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "kinds": pa.array(kinds, pa.list_(pa.string())),
                "starts": pa.array(starts, pa.list_(pa.int32())), "ends": pa.array(ends, pa.list_(pa.int32())),
                "texts": pa.array(texts, pa.list_(pa.string())),
                "pairs": pa.array([pairs if i == 0 else None for i in range(len(rows))], pa.list_(pa.int64()))})

    return materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokens, FOUND_SCHEMA))


def infer_formats(found: DataFrame, strings: int = TRAINING_STRINGS) -> Formats:
    """Automata from at most `strings` distinct credentials of each kind, and the ordinary text around them.

    Without any base span no format is known.
    """
    texts = (found.select(F.explode(F.arrays_zip("kinds", "texts")).alias("x"))
             .select(F.col("x.kinds").alias("kind"), F.col("x.texts").alias("text")).distinct())
    automata = []
    for kind in KINDS[:-1]:
        rows = texts.where(F.col("kind") == kind).orderBy(F.xxhash64("text"), "text").limit(strings).collect()
        if rows:
            automata.append(Automaton([row["text"] for row in rows]))
    pairs = np.zeros(_KINDS_OF_CHARACTER**2)
    for place, count in found.select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col")).collect():
        pairs[place] = count
    return Formats(tuple(automata), OrdinaryText(pairs))


def scan(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row: structs of kind, start and end by start, then by kind as listed in KINDS.

    Positions count code points; ends are exclusive. A null text is empty.
    Repeated rows are scanned each.
    """
    found = find_all(documents)
    formats = infer_formats(found)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in formats.spans(*row)]
                     for row in zip(*(batch.column(i).to_pylist() for i in range(1, 5)))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    return found.drop("pairs").mapInArrow(judge, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def mask_text(text: str, formats: Formats, mask: str) -> str:
    """A text with every run of found characters replaced by the mask."""
    out, at = [], 0
    for start, _, end in formats.spans(*(list(zip(*find_tokens(text))) or [(), (), (), ()])):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every found span masked in `text`; all other columns stay as they are."""
    formats = infer_formats(find_all(documents))
    place = documents.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = [None if text is None else mask_text(text, formats, mask) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(replace, documents.schema)
