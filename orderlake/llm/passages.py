"""Exact removal of repeated passages, by merging sorted runs of suffixes.

A byte is removed if a string of ``WINDOW`` bytes that covers it also starts in a document with a smaller
id. Sorting every suffix of a corpus would exchange many times its size. So suffixes are taken at anchors
only: the anchor of a window is its smallest ``GRAM`` bytes by hash, which depends on the window alone.
Equal windows have equal anchors, wherever they stand. All windows with one anchor form a block.

1. Documents are dealt into chunks of bounded size, once; every later step reads that exchange again.
2. Anchors that occur in one document alone can't belong to a repeated window. Short fingerprints tell them.
3. For the others, each chunk sorts its blocks' suffixes from the anchor on, merges equal ones, and hands
   them out front-coded: each suffix without the bytes that it shares with the one before.
4. Loser trees merge the runs. Each contender knows how many bytes it shares with the last winner, so
   known prefixes are never compared again. Suffixes that share an anchor come out side by side, and
   each window learns the smallest document that has it.
5. The chunks apply these answers to their documents.

Equal suffixes of a chunk travel once, so a passage that stands in a third of all documents costs each
merge one entry for each chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlake.llm.texts import constants, free_name, mix

WINDOW, GRAM = 50, 16
#: Places in a window where a gram can start.
PLACES = WINDOW - GRAM + 1
#: Bytes of a block's key: from the anchor on, before the anchor (backwards), and both lengths.
WIDTH = WINDOW + PLACES - 1 + 2
CHUNK_BYTES = 4 << 20
STRETCH_BYTES = 1 << 17
LAST_ID = np.iinfo(np.int64).max

_MULTIPLIERS = constants(2, 6)


class Chunk:
    """Documents in a fixed order, with the blocks of their windows."""

    def __init__(self, rows: pa.Table):
        ids, texts = rows["doc_id"].to_pylist(), [(t or "").encode() for t in rows["text"].to_pylist()]
        order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0, texts[k]))
        self.order, self.ids, self.texts = order, [ids[k] for k in order], [texts[k] for k in order]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join(self.texts) + bytes(2 * WINDOW), np.uint8)
        #: For each block: anchor, first and last window, and fingerprint of the anchor's bytes.
        parts = [self._blocks(*stretch) for stretch in self._stretches(lengths)]
        self.anchor, self.low, self.high, self.print = map(np.concatenate, zip(*parts, strict=True))
        self.document = np.searchsorted(self.starts, self.low, "right") - 1

    def _stretches(self, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last document, exclusive, of stretches short enough for the processor's cache."""
        stretch = (np.cumsum(lengths) - 1) // STRETCH_BYTES
        edges = np.flatnonzero(np.diff(stretch, prepend=-2, append=np.iinfo(np.int64).max))
        yield from zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)

    def _blocks(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The blocks of some neighbouring documents."""
        lengths = np.array([len(t) for t in self.texts[first:last]], np.int64)
        origin, size = int(self.starts[first]), int(lengths.sum())
        part = self.data[origin : origin + size + 2 * WINDOW].astype(np.uint64)
        # The first gram bytes as two numbers, by doubling: 1, 2, 4 and 8 bytes.
        for step in (1, 2, 4):
            part = part[:-step] | (part[step:] << np.uint64(8 * step))
        grams = mix(part[:-8] * _MULTIPLIERS[0] + (part[8:] ^ (part[8:] >> np.uint64(29))) * _MULTIPLIERS[1])[: size + PLACES]
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach * 2 <= PLACES:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < PLACES:
            least = np.minimum(least[: len(least) - (PLACES - reach)], least[PLACES - reach :])
        anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Places whose window would run into the next document belong to no block.
        inside = np.ones(len(anchors), bool)
        for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist(), strict=True):
            inside[end - min(length, WINDOW - 1) : end] = False
        inside[size:] = False
        change = np.flatnonzero(np.diff(np.where(inside, anchors, -1), prepend=-1, append=-1))
        low, high = change, np.append(change[1:], len(anchors)) - 1
        held = np.append(inside, False)[low]
        low, high = low[held], high[held]
        return anchors[low] + origin, low + origin, high + origin, grams[anchors[low]] >> np.uint64(16)

    def prints(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct fingerprints, the block's place among them, and which of them occur in two documents here."""
        prints, place = np.unique(self.print, return_inverse=True)
        low, high = np.full(len(prints), len(self.texts)), np.full(len(prints), -1)
        np.minimum.at(low, place, self.document)
        np.maximum.at(high, place, self.document)
        return prints, place, low < high

    def keys(self, blocks: np.ndarray) -> np.ndarray:
        """A row of ``WIDTH`` bytes for each block; equal rows have equal windows."""
        anchor, low, end = self.anchor[blocks, None], self.low[blocks, None], self.high[blocks, None] + WINDOW
        rows = np.zeros((len(blocks), WIDTH), np.uint8)
        ahead, behind = anchor + np.arange(WINDOW), anchor - 1 - np.arange(PLACES - 1)
        rows[:, :WINDOW] = np.where(ahead < end, self.data[np.minimum(ahead, len(self.data) - 1)], 0)
        rows[:, WINDOW:-2] = np.where(behind >= low, self.data[np.maximum(behind, 0)], 0)
        rows[:, -2], rows[:, -1] = (end - anchor)[:, 0], (anchor - low)[:, 0]
        return rows

    def run(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct keys, the smallest document id of each, and each block's place among them."""
        rows = self.keys(blocks)
        words = np.pad(rows, ((0, 0), (0, -WIDTH % 8))).view(">u8").astype(np.uint64)
        order = np.lexsort(words.T[::-1])
        changed = np.append(True, (np.diff(words[order], axis=0) != 0).any(1)) if len(order) else np.zeros(0, bool)
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(changed) - 1
        ids = np.full(int(changed.sum()), LAST_ID)
        own = np.array([LAST_ID if i is None else i for i in self.ids], np.int64)
        np.minimum.at(ids, place, own[self.document[blocks]])
        return rows[order[changed]], ids, place


def front_code(rows: np.ndarray) -> bytes:
    """Sorted rows, each as the number of bytes shared with the row before and the bytes that follow."""
    same = np.zeros(len(rows), np.int64)
    same[1:] = (rows[1:] != rows[:-1]).argmax(1)
    rest = rows[np.arange(WIDTH) >= same[:, None]]
    return zstandard.compress(len(rows).to_bytes(8, "little") + same.astype(np.uint8).tobytes() + rest.tobytes(), 1)


def read_run(coded: bytes, run: int) -> Iterator[tuple[int, bytes, int, int]]:
    """Shared bytes, key, run and place of each row of a front-coded run."""
    data = zstandard.decompress(coded)
    count = int.from_bytes(data[:8], "little")
    at, key = 8 + count, b""
    for place, same in enumerate(data[8 : 8 + count]):
        key = key[:same] + data[at : at + WIDTH - same]
        at += WIDTH - same
        yield same, key, run, place


def merge_runs(runs: list[Iterator[tuple[int, bytes, int, int]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All rows of sorted runs in order, each with the bytes it shares with the row before.

    Every inner node of the tree holds the loser of its match and how much that one shares with the winner.
    A row that shares more with the last winner than its opponent is the smaller one; only equal counts
    need a comparison, and that starts behind the shared bytes.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    ended = (-1, b"", -1, -1)
    tree: list[tuple[int, bytes, int, int]] = [ended] * leaves

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        one, other = a[1][a[0] :], b[1][a[0] :]
        apart = int.from_bytes(one) ^ int.from_bytes(other)
        same = a[0] + len(one) - (apart.bit_length() + 7) // 8
        return (a, (same, *b[1:])) if one <= other else (b, (same, *a[1:]))

    def start(node: int) -> tuple:
        if node >= leaves:
            return next(runs[node - leaves], ended) if node - leaves < len(runs) else ended
        winner, tree[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1)
    while winner[0] >= 0:
        yield winner
        node = winner[2] + leaves
        winner = next(runs[winner[2]], ended)
        while node > 1:
            node >>= 1
            other = tree[node]
            if winner[0] > other[0]:
                continue
            winner, tree[node] = play(winner, other)


def window_minima(group: list[tuple[bytes, int]]) -> list[list[int]]:
    """For keys with one anchor and their smallest documents: the smallest document that has each window."""
    if len(group) == 1:
        return [[group[0][1]]]
    smallest: dict[bytes, int] = {}
    windows = []
    for key, doc in group:
        ahead, behind = key[-2], key[-1]
        text = key[WINDOW : WINDOW + behind][::-1] + key[:ahead]
        own = [(behind - k, text[k : k + WINDOW]) for k in range(len(text) - WINDOW + 1)]
        windows.append(own)
        for w in own:
            if smallest.get(w, LAST_ID) >= doc:
                smallest[w] = doc
    return [[smallest[w] for w in own] for own in windows]


def answer_runs(runs: list[bytes], ids: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
    """For each run, how many answers each row has (one for all windows or one for each) and the answers."""
    counts = [np.ones(len(x), np.uint8) for x in ids]
    answers: list[list] = [[None] * len(x) for x in ids]

    def settle(group: list[tuple[bytes, int]], owners: list[list[tuple[int, int]]]) -> None:
        for minima, places in zip(window_minima(group), owners, strict=True):
            minima = minima[:1] if min(minima) == max(minima) else minima
            for run, place in places:
                counts[run][place] = len(minima)
                answers[run][place] = minima

    group: list[tuple[bytes, int]] = []
    owners: list[list[tuple[int, int]]] = []
    for same, key, run, place in merge_runs([read_run(r, i) for i, r in enumerate(runs)]):
        doc = int(ids[run][place])
        if group and same >= WIDTH:
            owners[-1].append((run, place))
            if doc < group[-1][1]:
                group[-1] = (key, doc)
            continue
        if group and same < GRAM:
            settle(group, owners)
            group, owners = [], []
        group.append((key, doc))
        owners.append([(run, place)])
    if group:
        settle(group, owners)
    return [(c.tobytes(), np.array([m for x in a for m in x], np.int64).tobytes()) for c, a in zip(counts, answers, strict=True)]


def packed(values: bytes) -> bytes:
    """Compressed bytes."""
    return zstandard.compress(values, 1)


def numbers(value: bytes, kind: type) -> np.ndarray:
    """The array that ``packed`` holds."""
    return np.frombuffer(zstandard.decompress(value), kind)


def repeated_spans(docs: DataFrame, report: Callable[[pa.Table, list[bytes], list[np.ndarray]], dict], schema: StructType) -> DataFrame:
    """Find the bytes to remove in every document and report on each.

    ``report`` gets rows of ``docs``, their texts and for each the sorted starts and ends of its removed
    spans. It returns the columns of ``schema`` by name.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-total // CHUNK_BYTES))
    of = free_name(docs, "chunk")
    texts = docs.withColumn(of, F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))).repartition(parts, of)

    def hand_out_prints(key: tuple, rows: pa.Table) -> pa.Table:
        prints, _, twice = Chunk(rows).prints()
        part = prints % np.uint64(parts)
        out = [(key[0].as_py(), p, packed(prints[part == p].tobytes()), packed(np.packbits(twice[part == p]).tobytes())) for p in range(parts)]
        return pa.table(dict(zip(("chunk", "part", "prints", "twice"), zip(*out, strict=True), strict=True)), pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("prints", pa.binary()), ("twice", pa.binary())]))

    def find_repeated(rows: pa.Table) -> pa.Table:
        prints = [numbers(x, np.uint64) for x in rows["prints"].to_pylist()]
        twice = [np.unpackbits(numbers(x, np.uint8), count=len(p)).astype(bool) for x, p in zip(rows["twice"].to_pylist(), prints, strict=True)]
        found, n = np.unique(np.concatenate(prints), return_counts=True)
        again = [t | (n[np.searchsorted(found, p)] > 1) for p, t in zip(prints, twice, strict=True)]
        return pa.table({"chunk": rows["chunk"], "part": rows["part"], "repeated": pa.array([packed(np.packbits(x).tobytes()) for x in again], pa.binary())})

    prints = texts.groupBy(of).applyInArrow(hand_out_prints, "chunk long, part int, prints binary, twice binary")
    repeated = prints.groupBy("part").applyInArrow(find_repeated, "chunk long, part int, repeated binary")

    def blocks_by_part(chunk: Chunk, answers: pa.Table) -> Iterator[tuple[dict, np.ndarray]]:
        """The rows of answers to a chunk, each with the blocks whose anchors it says are repeated."""
        prints, place, _ = chunk.prints()
        part = prints % np.uint64(parts)
        for row in answers.to_pylist():
            own = np.flatnonzero(part == row["part"])
            chosen = np.zeros(len(prints), bool)
            chosen[own] = np.unpackbits(numbers(row["repeated"], np.uint8), count=len(own)).astype(bool)
            yield row, np.flatnonzero(chosen[place])

    run_schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("repeated", pa.binary()), ("run", pa.binary()), ("ids", pa.binary())])

    def hand_out_runs(rows: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows:
            chunk = Chunk(rows)
            for row, blocks in blocks_by_part(chunk, answers):
                if len(blocks):
                    keys, ids, _ = chunk.run(blocks)
                    out.append(row | {"run": front_code(keys), "ids": packed(ids.tobytes())})
        return pa.Table.from_pylist(out, run_schema)

    answer_schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("repeated", pa.binary()), ("counts", pa.binary()), ("minima", pa.binary())])

    def merge(rows: pa.Table) -> pa.Table:
        found = answer_runs(rows["run"].to_pylist(), [numbers(x, np.int64) for x in rows["ids"].to_pylist()])
        return pa.table([rows["chunk"], rows["part"], rows["repeated"], pa.array([packed(c) for c, _ in found], pa.binary()), pa.array([packed(m) for _, m in found], pa.binary())], schema=answer_schema)

    runs = texts.groupBy(of).cogroup(repeated.groupBy("chunk")).applyInArrow(hand_out_runs, "chunk long, part int, repeated binary, run binary, ids binary")
    answers = runs.groupBy("part").applyInArrow(merge, "chunk long, part int, repeated binary, counts binary, minima binary")
    arrow = to_arrow_schema(schema)

    def apply(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(rows)
        own = np.array([LAST_ID if i is None else i for i in chunk.ids], np.int64)
        covered = np.zeros(len(chunk.data) + 1, np.int64)
        for row, blocks in blocks_by_part(chunk, answers):
            place = chunk.run(blocks)[2]
            counts, minima = numbers(row["counts"], np.uint8).astype(np.int64), numbers(row["minima"], np.int64)
            first = np.cumsum(counts) - counts
            windows = chunk.high[blocks] - chunk.low[blocks] + 1
            block = np.repeat(np.arange(len(blocks)), windows)
            shift = np.arange(len(block)) - np.repeat(np.cumsum(windows) - windows, windows)
            smallest = minima[first[place[block]] + np.where(counts[place[block]] > 1, shift, 0)]
            removed = (chunk.low[blocks][block] + shift)[smallest < own[chunk.document[blocks][block]]]
            np.add.at(covered, removed, 1)
            np.add.at(covered, removed + WINDOW, -1)
        gone = np.cumsum(covered) > 0
        spans = [np.flatnonzero(np.diff(gone[a : a + len(t)], prepend=False, append=False)).reshape(-1, 2) for a, t in zip(chunk.starts, chunk.texts, strict=True)]
        columns = report(rows.take(pa.array(chunk.order, pa.int64())), chunk.texts, spans)
        return pa.table({f.name: pa.array(c, f.type) if isinstance(c := columns[f.name], list) else c for f in arrow}).cast(arrow)

    return texts.groupBy(of).cogroup(answers.groupBy("chunk")).applyInArrow(apply, schema)


def remaining(text: bytes, spans: np.ndarray) -> bytes:
    """The text without the spans."""
    ends = [0, *spans[:, 1].tolist()]
    return b"".join(text[a:b] for a, b in zip(ends, [*spans[:, 0].tolist(), len(text)], strict=True))


def digest_remaining(docs: DataFrame) -> DataFrame:
    """What is left of every document without the passages that earlier documents have.

    Returns for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept_sha256. A null text counts
    as empty. A null id is larger than any other; rows with the same id don't remove each other's bytes.
    """

    def report(rows: pa.Table, texts: list[bytes], spans: list[np.ndarray]) -> dict:
        return {
            "doc_id": rows["doc_id"],
            "n_bytes": [len(t) for t in texts],
            "n_removed": [int((s[:, 1] - s[:, 0]).sum()) for s in spans],
            "n_spans": [len(s) for s in spans],
            "kept_sha256": [hashlib.sha256(remaining(t, s)).hexdigest() for t, s in zip(texts, spans, strict=True)],
        }

    numbers_only = StructType([StructField(n, LongType()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")])
    return repeated_spans(docs.select("doc_id", "text"), report, numbers_only.add("kept_sha256", StringType()))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, each text without the passages that earlier documents have.

    Odd rows are handled as in ``digest_remaining``; null texts stay null. A character that loses some of its
    bytes is left out.
    """
    columns = docs.columns

    def report(rows: pa.Table, texts: list[bytes], spans: list[np.ndarray]) -> dict:
        cut = [None if old is None else remaining(t, s).decode("utf-8", "ignore") for old, t, s in zip(rows["text"].to_pylist(), texts, spans, strict=True)]
        return {name: rows[name] for name in columns} | {"text": cut}

    return repeated_spans(docs, report, docs.schema)
