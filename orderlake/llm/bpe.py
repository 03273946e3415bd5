"""Byte-pair encoding and decoding of whole texts.

A text is cut into pieces (words with their leading space, numbers, signs, white space). Within
a piece, an automaton finds the longest vocabulary token at every position. The encoder takes
the longest token that may stand beside the previous one and steps back when none can. Two
tokens may stand side by side if merging their joined bytes by rank would leave the border
between them; this is decided once for each pair. The result equals merging by rank.

Decoding looks up each id's bytes in one table of all tokens by offset.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from orderlake.llm.texts import PieceIds, map_rows

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 60
MOST_PAIRS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class OffsetTable:
    """Byte strings by number, kept in one buffer."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        """The entries of ``ids`` one after another."""
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file (JSON with model and added tokens)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in self.added}
        self.length = {i: len(b) for i, b in plain.items()}
        by_bytes = {b: i for i, b in plain.items()}
        self.shorter = {i: next((by_bytes[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in by_bytes), None) for i, b in plain.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.made_of.setdefault(ids[left + right], (*pair, rank))
        self.tokens = ahocorasick.Automaton()
        for b, i in by_bytes.items():
            self.tokens.add_word(b.decode("latin-1"), i)
        self.tokens.make_automaton()
        size = max([*plain, *self.added.values()]) + 1
        special = {i: t.encode() for t, i in self.added.items()}
        self.bytes_of = OffsetTable([special.get(i) or plain.get(i, b"") for i in range(size)])
        self.decimal_of = OffsetTable([b"%d," % i for i in range(size)])
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.borders: dict[tuple[int, int], bool] = {}
        self.known = PieceIds(lambda pieces: map(self.encode_piece, pieces), most=1_000_000)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that touch a token's border while it grows, each with the rank at which it is used up."""
        edge, until = [(token, NEVER)], self.made_of.get(token)
        while until:
            edge.append((until[side], until[2]))
            until = self.made_of.get(until[side])
        return edge

    def may_adjoin(self, left: int, right: int) -> bool:
        """Whether no merge by rank crosses the border between two tokens. Of equal ranks, the left one goes first."""
        if (left, right) not in self.borders:
            if len(self.borders) >= MOST_PAIRS:
                self.borders.clear()
            before = self._edge(right, 0)
            self.borders[left, right] = not any(
                (rank := self.rank.get((a, b), NEVER)) < a_until and rank <= b_until and rank != NEVER
                for a, a_until in self._edge(left, 1)
                for b, b_until in before
            )
        return self.borders[left, right]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        text = piece.encode().decode("latin-1")
        longest, length = [0] * len(text), self.length
        for end, token in self.tokens.iter(text):
            longest[end - length[token] + 1] = token
        out: list[int] = []
        borders, last = self.borders, len(text)
        at, dead, token = 0, set(), longest[0]
        while at < last:
            end = at + length[token]
            if end not in dead:
                fits = borders.get((out[-1], token)) if out else True
                if self.may_adjoin(out[-1], token) if fits is None else fits:
                    out.append(token)
                    if end == last:
                        break
                    at, token = end, longest[end]
                    continue
            token = self.shorter[token]
            while token is None:
                dead.add(at)
                token = out.pop()
                at -= self.length[token]
                token = self.shorter[token]
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text. Added tokens that stand in the text keep their own ids."""
        if not self.added or not any(t in text for t in self.added):
            return self.known(PIECES.findall(text))
        parts = self.split_added.split(text)
        return np.concatenate([np.array([self.added[p]], "<u4") if i % 2 else self.known(PIECES.findall(p)) for i, p in enumerate(parts)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid text become replacement characters."""
        return self.bytes_of.join(ids).decode("utf-8", "replace")

    def decimals(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return self.decimal_of.join(ids)[:-1]


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary, built once in each worker."""
    return BytePairCodec(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text.

    ``vocabulary`` is the content of the vocabulary file. Returns, for each row of ``docs``, doc_id,
    tokens (ids as little-endian unsigned 32-bit integers) and decoded text. A null text counts as
    empty and has no tokens; repeated rows and rows without an id are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch):
        c = codec(shared.value)
        ids = [c.encode(t or "") for t in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "tokens": [x.tobytes() for x in ids], "decoded": [c.decode(x) for x in ids]}

    return map_rows(docs.select("doc_id", "text"), work, "doc_id long, tokens binary, decoded string")


def digest_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both results instead of the results.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256.
    Odd rows are handled as in ``encode_documents``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def work(batch):
        c = codec(shared.value)
        ids = [c.encode(t or "") for t in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": [len(x) for x in ids],
            "ids_sha256": [sha(c.decimals(x)) for x in ids],
            "decoded_sha256": [sha(c.decode(x).encode()) for x in ids],
        }

    return map_rows(docs.select("doc_id", "text"), work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
