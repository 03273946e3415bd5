"""Packing of tokenised documents into sequences of a fixed length.

Only a document's length matters for packing, and there are at most ``capacity`` different lengths.
So the search works on how many pieces have each length, and a solution is a list of bin layouts with
the number of bins that use each. Its size doesn't grow with the number of documents.

The search is a grouping genetic algorithm. A child takes well-filled bins whole from one parent, keeps
the bins of the other as far as pieces for them are left, and puts the displaced pieces where they fit
best. Islands evolve apart, one in each Spark task, and hand their best solution to the next island
after each round.

Every piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.texts import PieceIds, map_rows
from orderlake.plans.tables import checkpoint_root

CAPACITY = 4096
END_OF_TEXT = 1
#: Words, single digits and runs of signs. White space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\x09-\x0D\x20\x85\xA0\p{L}\p{N}]+")
#: Characters that Unicode normalisation leaves alone and that are white space to Python and the vocabulary alike; texts of
#: these are encoded in parts between white space.
SIMPLE = re.compile("[\x00-\x1b\x20-˿]*")
#: What the last token of a word ends with.
WORD_END = "</w>"
#: A bin layout: lengths with their number of copies, and how many bins have it.
Layout = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class Evolution:
    """Effort of the search."""

    islands: int = 6
    rounds: int = 2
    generations: int = 6
    population: int = 4
    #: Bins with at most this share of free space count as well filled.
    waste: float = 0.002


class WordTokenizer:
    """Token ids of whole texts under a vocabulary with word ends."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(vocabulary)
        self.model.no_truncation()
        self.model.no_padding()
        self.added = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        tokens = self.model.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(WORD_END)]] = True
        self.known = PieceIds(self.encode_parts)

    def encode_parts(self, parts: list[str]) -> Iterator[np.ndarray]:
        """Ids of parts that hold no white space, encoded in one call and told apart by their number of words."""
        ids = np.array(self.model.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
        ends, start, words = np.flatnonzero(self.ends_word[ids]).tolist(), 0, 0
        for part in parts:
            words += 1 if part.isalpha() else len(WORDS.findall(part))
            end = ends[words - 1] + 1
            yield ids[start:end]
            start = end

    def __call__(self, text: str) -> np.ndarray:
        """Ids of the text, then the end of text. Texts with rarer characters or added tokens are encoded in one go."""
        if SIMPLE.fullmatch(text) and not any(t in text for t in self.added):
            ids = self.known(text.lower().split())
        else:
            ids = np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4")
        return np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> WordTokenizer:
    """The tokenizer of a vocabulary, built once in each worker."""
    return WordTokenizer(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every whole text and cut it into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids_crc32. A null text counts as empty and has one piece
    with the end of text alone. Repeated rows are cut like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch):
        encode = tokenizer(shared.value)
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = encode(text or "")
            for k, at in enumerate(range(0, len(ids), capacity)):
                rows.append((doc_id, k, at, min(capacity, len(ids) - at), zlib.crc32(ids[at : at + capacity].tobytes())))
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True), strict=True))

    return map_rows(docs.select("doc_id", "text"), work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], bins: Counter, capacity: int) -> Counter:
    """Put pieces, longest first, into the bin with the least space that holds them; open bins as needed."""
    by_space: dict[int, Counter] = {}
    open_spaces = 0  # bit s is set if a bin has s free places
    done: Counter = Counter()

    def put(layout: Layout, many: int) -> None:
        nonlocal open_spaces
        space = capacity - sum(length * copies for length, copies in layout)
        if space:
            by_space.setdefault(space, Counter())[layout] += many
            open_spaces |= 1 << space
        else:
            done[layout] += many

    for layout, many in bins.items():
        put(layout, many)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = open_spaces >> length
            if fitting:
                space = length + (fitting & -fitting).bit_length() - 1
                layout, many = by_space[space].popitem()
            else:
                space, layout, many = capacity, (), left
            copies = min(space // length, left)
            used = min(many, left // copies)
            if fitting:
                if many > used:
                    by_space[space][layout] = many - used
                if not by_space[space]:
                    open_spaces ^= 1 << space
            held = Counter(dict(layout))
            held[length] += copies
            put(tuple(sorted(held.items(), reverse=True)), used)
            left -= used * copies
    for layouts in by_space.values():
        done.update(layouts)
    return done


def cost(bins: Counter, capacity: int) -> tuple[int, float]:
    """Number of bins, and how evenly they are filled: of equally many bins, uneven ones leave more useful space."""
    return sum(bins.values()), -sum(m * (sum(a * b for a, b in x) / capacity) ** 2 for x, m in bins.items())


def cross(one: Counter, other: Counter, counts: dict[int, int], capacity: int, waste: float, rng: Random) -> Counter:
    """A child of two solutions: whole well-filled bins of ``other``, then bins of ``one``, then best fit."""
    left, child = Counter(counts), Counter()

    def take(layout: Layout, many: int) -> None:
        many = min([many, *(left[length] // copies for length, copies in layout)])
        if many > 0:
            child[layout] += many
            for length, copies in layout:
                left[length] -= many * copies

    for layout, many in other.items():
        if sum(a * b for a, b in layout) >= capacity * (1 - waste) and rng.random() < 0.5:
            take(layout, many)
    kept = sorted(one.items(), key=lambda x: -sum(a * b for a, b in x[0]))
    for layout, many in kept:
        if sum(a * b for a, b in layout) >= capacity * (1 - waste) or rng.random() < 0.7:
            take(layout, many)
    return best_fit({length: n for length, n in left.items() if n}, child, capacity)


def evolve(counts: dict[int, int], start: list[Counter], capacity: int, evolution: Evolution, seed: int) -> Counter:
    """The best solution of one island after its generations."""
    rng = Random(seed)
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    population = start or [best_fit(counts, Counter(), capacity)]
    while len(population) < evolution.population:
        # Other beginnings: some pieces are placed first, the rest fits in around them.
        first = {length: rng.randint(0, n) for length, n in counts.items()}
        rest = {length: n - first[length] for length, n in counts.items() if n > first[length]}
        population.append(best_fit(rest, best_fit({k: n for k, n in first.items() if n}, Counter(), capacity), capacity))
    for _ in range(evolution.generations):
        population.sort(key=lambda x: cost(x, capacity))
        if sum(population[0].values()) <= least:
            break
        one, other = rng.sample(population[: max(2, len(population) - 1)], 2)
        population[-1] = cross(one, other, counts, capacity, evolution.waste, rng)
    return min(population, key=lambda x: cost(x, capacity))


def pack_lengths(spark: SparkSession, counts: dict[int, int], capacity: int = CAPACITY, evolution: Evolution = Evolution()) -> Counter:
    """Few bins for pieces of which there are ``counts`` by length; islands evolve in Spark tasks."""
    if not counts:
        return Counter()
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    elites: list[Counter] = []
    for turn in range(evolution.rounds):
        guests = [[elites[i], elites[i - 1]] for i in range(len(elites))] or [[]] * evolution.islands
        shared = spark.sparkContext.broadcast((counts, guests))

        def run(batches, shared=shared, turn=turn):
            for batch in batches:
                for island in batch["id"].to_pylist():
                    found = evolve(shared.value[0], shared.value[1][island], capacity, evolution, island + 1000 * turn)
                    yield pa.RecordBatch.from_pydict({"id": [island], "bins": [json.dumps(list(found.items()))]})

        rows = spark.range(0, evolution.islands, 1, evolution.islands).mapInArrow(run, "id long, bins string").collect()
        elites = [Counter({tuple(map(tuple, layout)): n for layout, n in json.loads(r.bins)}) for r in sorted(rows)]
        if min(sum(e.values()) for e in elites) <= least:
            break
    return min(elites, key=lambda x: cost(x, capacity))


def places(bins: Counter) -> list[tuple[int, int, int, int, int, int]]:
    """For runs of pieces of one length: length, first and last rank, copies in a bin, first sequence and offset there."""
    rows, taken, sequence = [], Counter(), 0
    for layout, many in sorted(bins.items()):
        offset = 0
        for length, copies in layout:
            rows.append((length, taken[length], taken[length] + many * copies - 1, copies, sequence, offset))
            taken[length] += many * copies
            offset += length * copies
        sequence += many
    return rows


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, evolution: Evolution = Evolution()) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Null and
    empty texts take one token; repeated rows are packed once for each row; no documents give no rows.
    The table of places has at most a few rows for each length, whatever the number of documents, so it
    is broadcast.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    pieces = cut_documents(docs, vocabulary, capacity).checkpoint()
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)).cast("int"))
    by_block = pieces.groupBy("length", "block").count()
    counts = {r.length: r.n for r in by_block.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = places(pack_lengths(spark, counts, capacity, evolution))
    schema = "of_length long, first long, last long, copies long, sequence long, at long"
    slots = spark.createDataFrame(table, schema)
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = by_block.select(F.col("length").alias("b_length"), F.col("block").alias("b_block"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(order) - 1)
        .join(before, (F.col("length") == F.col("b_length")) & (F.col("block") == F.col("b_block")))
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("of_length")) & F.col("rank").between(F.col("first"), F.col("last")))
    turn = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(turn / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("at") + F.pmod(turn, F.col("copies")) * F.col("length")).cast("long").alias("offset"),
    )
