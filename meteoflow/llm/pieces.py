"""Encoding into SentencePiece ids and back, with a Viterbi search that streams.

The best segmentation is the one whose pieces have the largest sum of scores.
The search keeps only the positions from which a later piece can still start.
As soon as the best paths to all of them run through one boundary, the ids up
to it are certain and are given out, so a text of any length needs a window
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a space is written inside pieces.
SPACE = "▁"
#: Characters between two attempts to commit ids.
COMMIT_EVERY = 48
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 500_000
RESULT_SCHEMA = "doc_id long, ids array<int>, n_ids long, restored boolean"


class PieceEncoder:
    """Ids of texts under the pieces and scores of a model file.

    A text gets a space in front, as the model expects. Characters without a
    piece become the pieces of their UTF-8 bytes; so does the sign that stands
    for a space, which keeps decoding exact.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]) -> None:
        self._pieces, self._bytes = pieces, [i.to_bytes(4, "little") for i in byte_ids]
        # The pieces as a tree: for each character the nodes below it, and the id and score of the piece that ends there, if any.
        self._tree: dict[str, list] = {}
        for piece, (i, score) in pieces.items():
            below, node = self._tree, None
            for character in piece:
                node = below.setdefault(character, [{}, None, 0.0])
                below = node[0]
            if node:
                node[1:] = i.to_bytes(4, "little"), score
        self._longest = max(map(len, pieces), default=1)
        self._unknown = min((score for _, score in pieces.values()), default=0.0) - 10
        # A space after another character starts a word of its own unless some piece spans the two.
        self._cuts = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self._texts = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in pieces.items()}
        self._texts |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self._words: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceEncoder:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def stream(self, characters: str) -> Iterator[bytes]:
        """Runs of ids, as in `encode`, of text in which spaces are written as `SPACE`, each given out once it is certain."""
        tree, n, lowest = self._tree, len(characters), -float("inf")
        first = 0  # all before it has been given out
        best, back = [0.0], [(0, b"")]  # of the positions from `first` on, up to the last that a piece can reach
        for at in range(n):
            if len(best) <= at - first + self._longest:
                best += [lowest] * self._longest
                back += [None] * self._longest
            here, end = best[at - first], at - first + 1
            node = tree.get(characters[at])
            if (node is None or node[1] is None) and here + self._unknown > best[end]:
                best[end] = here + self._unknown
                back[end] = at, b"".join([self._bytes[b] for b in characters[at].encode(errors="replace")])
            while node is not None:
                below, piece, score = node
                if piece is not None and here + score > best[end]:
                    best[end], back[end] = here + score, (at, piece)
                if not below or end + first == n:
                    break
                node = below.get(characters[end + first])
                end += 1
            if at + 1 == n or at - first >= COMMIT_EVERY and at % COMMIT_EVERY == 0:
                live = {n} if at + 1 == n else {i + first for i in range(at + 1 - first, len(best)) if back[i] is not None}
                while len(live) > 1:
                    latest = max(live)
                    live.remove(latest)
                    live.add(back[latest - first][0])
                certain = end = live.pop()
                path = []
                while end > first:
                    end, ids = back[end - first]
                    path.append(ids)
                if path:
                    yield b"".join(reversed(path))
                    del best[:certain - first], back[:certain - first]
                    first = certain

    def _word(self, word: str) -> bytes:
        return b"".join(self.stream(word))

    def encode(self, text: str) -> bytes:
        """The ids as consecutive little-endian 32-bit numbers; none for an empty text."""
        if not text:
            return b""
        if SPACE in text:
            signs = b"".join([self._bytes[b] for b in SPACE.encode()])
            parts = [" " + text.split(SPACE)[0], *text.split(SPACE)[1:]]
            return signs.join(self._spaced(part) for part in parts)
        return self._spaced(" " + text)

    def _spaced(self, text: str) -> bytes:
        if not self._cuts:
            return self._word(text.replace(" ", SPACE))
        # Spaces that follow each other stay with the word after them.
        words = text.split(" ")
        known = self._words
        if "" in words[1:]:
            joined, gap = [words[0]], ""
            for word in words[1:]:
                gap += SPACE
                if word:
                    joined.append(gap + word)
                    gap = ""
            words = [w for w in (*joined, gap) if w]
        else:
            words = [w for w in (words[0], *[SPACE + w for w in words[1:]]) if w]
        new = {w for w in words if w not in known}
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            known.update((w, self._word(w)) for w in new)
        return b"".join([known[w] for w in words])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space in front."""
        return b"".join(map(self._texts.__getitem__, ids.tolist()))[1:].decode(errors="replace")


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder.load(path)
    return _ENCODERS[path]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, n_ids, restored) of every row.

    restored: decoding the ids gives the text again. A null text is empty and
    has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _encoder(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [np.frombuffer(model.encode(text), "<i4") for text in texts]
                lengths = np.array([len(x) for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    "n_ids": pa.array(lengths), "restored": pa.array([model.decode(x) == text for x, text in zip(ids, texts)])})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, RESULT_SCHEMA)
