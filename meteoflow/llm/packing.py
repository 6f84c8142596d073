"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces are placed longest first. Among the
open sequences that have room for a piece under every capacity, the one is
chosen that is left with the smallest weighted residual (rule "norm") or
whose residual best matches the piece's demand (rule "dot").

Packing is dealt out to groups of bounded size; each group leaves about one
sequence partly filled, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.sources.tables import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"
#: Pieces that one task packs.
GROUP_PIECES = 25_000
#: Distinct words, and runs of text between blanks, after which a Python worker begins to forget those not met again.
REMEMBERED = 200_000

#: Texts of these characters are cut into words here; all others go to the tokenizer whole. A few capitals up to
#: U+024F have small letters beyond it, which the word pattern does not know.
_PLAIN = re.compile("[\t\n\r -~" + "".join(c for c in map(chr, range(0xA1, 0x250)) if max(c.lower()) < "\u0250") + "]*")
#: The word pattern of the tokenizer for lower-cased plain text.
_WORD = re.compile("[a-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9\u00b2\u00b3\u00b9\u00bc-\u00be]"
                   "|[^\\sa-z0-9\u00aa\u00b2\u00b3\u00b5\u00b9\u00ba\u00bc-\u00be\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(256 + i) for i, b in enumerate(others)}


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each residual counts in the choice."""

    tokens: int = 2048
    documents: int = 2048
    attention_cost: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")
        if self.documents < 1 or self.tokens < 1 or self.attention_cost < self.tokens**2:
            raise ValueError("a sequence must have room for one full piece")


class WordTokenizer:
    """Token ids of texts, with the ids of each word remembered.

    The tokenizer lower-cases, cuts a text into words and encodes each word
    on its own, so remembered words give the ids of the whole text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _recall(self, text: str) -> bytes | None:
        """The ids of a word or run, which is then kept when older ones are forgotten."""
        ids = self._known.get(text)
        if ids is None and text in self._older:
            ids = self._known[text] = self._older[text]
        return ids

    def _word(self, word: str) -> bytes:
        ids = self._recall(word)
        if ids is None:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            ids = self._known[word] = np.array([t.id for t in self._model.tokenize(letters)], "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as consecutive little-endian 32-bit numbers."""
        if "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        runs = text.replace("\n", " ").split(" ")
        if len(self._known) >= REMEMBERED:
            self._known, self._older = {}, self._known
        known = self._known
        try:
            return b"".join([known[run] for run in runs])
        except KeyError:
            new = {run for run in runs if run not in known}
        for run in new:
            if self._recall(run) is None:
                known[run] = b"".join([self._word(word) for word in _WORD.findall(run.lower())])
        return b"".join([known[run] for run in runs])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def token_pieces(documents: DataFrame, tokenizer_path: str, tokens: int = 2048) -> DataFrame:
    """Pieces of at most `tokens` ids of every document, with id 0 as its end.

    A null text is an empty one and gives the single id 0. Repeated rows are
    separate documents. Only a document longer than a sequence is cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at:at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                columns = zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows),
                              (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))
                yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, values, kind in columns})

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, placed longest first under every capacity."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention_cost], float)
    weights = np.array(capacity.weights)[:, None]
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = int(lengths.min(initial=capacity.tokens))
    room = np.empty((3, 1024))
    numbers = np.empty(1024, np.int64)
    n_open = made = 0
    for step, i in enumerate(order):
        length = int(lengths[i])
        demand = np.array([[length], [1.0], [float(length) ** 2]])
        chosen = -1
        if n_open:
            left = room[:, :n_open] - demand
            fits = (left >= 0).all(axis=0)
            if capacity.rule == "norm":
                cost = (weights * (left / limits[:, None]) ** 2).sum(axis=0)
            else:
                cost = -(weights * room[:, :n_open] * demand / limits[:, None] ** 2).sum(axis=0)
            cost[~fits] = np.inf
            best = int(cost.argmin())
            chosen = best if fits[best] else -1
        if chosen < 0:
            if n_open == room.shape[1]:
                room, numbers = np.concatenate([room, room], axis=1), np.concatenate([numbers, numbers])
            chosen, n_open = n_open, n_open + 1
            room[:, chosen], numbers[chosen] = limits, made
            made += 1
        sequence[i], offset[i] = numbers[chosen], capacity.tokens - int(room[0, chosen])
        room[:, chosen] -= demand[:, 0]
        if room[0, chosen] < smallest or room[1, chosen] < 1 or room[2, chosen] < smallest**2:
            n_open -= 1  # nothing fits any more: the last open sequence takes its place
            room[:, chosen], numbers[chosen] = room[:, n_open], numbers[n_open]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and its place there.

    Sequence numbers are unique over all groups. An empty input gives an
    empty result.
    """
    pieces = materialize(pieces.select("doc_id", "piece", "start", "length", "ids_crc32"))
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        return (table.drop_columns(["part"])
                .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(place, PACKED_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize, cut and pack whole documents."""
    return pack(token_pieces(documents, tokenizer_path, capacity.tokens), capacity)
