"""Scores of documents by masked pseudo-likelihood.

A small network sees the three words before a word and the three after it, and predicts the word between them. The score
of a document is the sum of the log-probabilities of all its words, each given its surroundings.

The network's output is a choice among ``TOPICS`` word distributions, such as those of languages or subjects. A word's
probability is its share in each distribution, weighted by that choice. So a prediction costs a few outputs and not one for each
word of the vocabulary, and yet every word has probabilities of its own. The distributions begin with what stands around
the most frequent words. Then each round trains the network in numpy on all texts, every task a copy on its own
ones, and counts anew how often each word falls to each distribution. The copies are averaged by their number of words.

The counts of all words are a table that grows with the corpus. Tasks know the ``KNOWN`` most frequent words. The others are predicted
as one of ``SHARED`` groups with equal first letters, times the word's part in all occurrences of its group; for that, their counts
are joined to the documents that have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import cut_batch, map_rows, word_hashes
from orderlake.plans.tables import checkpoint_root

#: Words with probabilities of their own, at most, and groups of all others.
KNOWN, SHARED = 1 << 17, 1024
#: Most frequent words whose pairs give the first distributions.
PAIRED = 256
REACH = 3
AROUND = (*range(-REACH, 0), *range(1, REACH + 1))
TOPICS, HIDDEN, BATCH, RATE, ROUNDS = 12, 24, 1024, 0.2, 2
ONES = np.ones(TOPICS, "f4")
#: Occurrences that every word is taken to have besides the counted ones, spread like all words over the distributions.
SMOOTHING = 4.0
#: Distinct words whose counts a task holds before it passes them on.
HELD = 1 << 21


def hashed_words(texts: list[str | None], stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words, and where each text's words begin."""
    return word_hashes([(t or "").lower().encode() for t in texts], stems)


def merge_counts(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and the sums of their counts."""
    words, place = np.unique(words, return_inverse=True)
    return words, np.bincount(place, n, len(words)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash) and n: how often each word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        words, n, new = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        for part in (part for batch in batches for part in cut_batch(batch)):
            new.append(np.unique(hashed_words(part["text"].to_pylist())[0], return_counts=True))
            if sum(len(x[0]) for x in new) > HELD // 4:
                words, n = merge_counts(np.concatenate([words, *(x[0] for x in new)]), np.concatenate([n, *(x[1] for x in new)]))
                new = []
            if len(words) > HELD:
                yield rows(words, n)
                words, n = words[:0], n[:0]
        yield rows(*merge_counts(np.concatenate([words, *(x[0] for x in new)]), np.concatenate([n, *(x[1] for x in new)])))

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def known_words(counts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, at most ``KNOWN``, most frequent first."""
    size = F.floor(4 * F.log2("n"))
    least = None
    total = 0
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row.words
        if total > KNOWN:
            break
        least = row["size"]
    top = counts.where(size >= least if least is not None else F.lit(False)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return top["word"].to_numpy().astype(np.int64).view(np.uint64)


def number_words(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """doc_id, numbers (a 32-bit number for each word) and rare (hashes of the words that aren't known).

    Known words are numbered by frequency; the groups of all others follow.
    """
    order = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast((known[order], order.astype("<i4")))

    def work(batch: pa.RecordBatch) -> dict:
        among, numbers_of = shared.value
        (words, starts), bounds = hashed_words(batch["text"].to_pylist(), (3,))
        numbers, rare = (len(among) + starts % np.uint64(SHARED)).astype("<i4"), np.ones(len(words), bool)
        if len(among):
            at = np.minimum(np.searchsorted(among, words), len(among) - 1)
            rare = among[at] != words
            numbers[~rare] = numbers_of[at[~rare]]
        return {
            "doc_id": batch["doc_id"],
            "numbers": [part.tobytes() for part in np.split(numbers, bounds[1:-1])],
            "rare": np.split(words[rare].view(np.int64), np.concatenate(([0], np.cumsum(rare)))[bounds[1:-1]]),
        }

    return map_rows(docs.select("doc_id", "text"), work, "doc_id long, numbers binary, rare array<long>")


def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of all words, those around each (-1 beyond the text's ends), and where each text begins."""
    texts = batch["numbers"].to_pylist()
    bounds = np.cumsum([0, *(len(t) // 4 for t in texts)])
    numbers = np.frombuffer(b"".join(texts), "<i4")
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    n = len(numbers)
    padded, owner = np.pad(numbers, REACH), np.pad(text, REACH, constant_values=-1)
    around = np.empty((n, len(AROUND)), np.int32)
    for column, k in enumerate(AROUND):
        around[:, column] = np.where(owner[REACH + k : REACH + k + n] == text, padded[REACH + k : REACH + k + n], -1)
    return numbers, around, bounds


def count_pairs(numbered: DataFrame) -> np.ndarray:
    """How often one of the ``PAIRED`` most frequent words (second axis) has another (third axis) 1, 2 or more words after it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(REACH * PAIRED * PAIRED, np.int64)
        for part in (part for batch in batches for part in cut_batch(batch)):
            numbers, around, _ = windows(part)
            for step, other in enumerate(around[:, REACH:].T):
                both = (numbers < PAIRED) & (other >= 0) & (other < PAIRED)
                pairs += np.bincount((step * PAIRED + numbers[both]) * PAIRED + other[both], minlength=len(pairs))
        there = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(pairs[there])], names=["pair", "n"])

    found = numbered.select("numbers").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(REACH * PAIRED * PAIRED)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(REACH, PAIRED, PAIRED)


def split_pairs(pairs: np.ndarray, steps: int = 200) -> np.ndarray:
    """Counts of each word (row) in each distribution (column), such that words with like surroundings share distributions."""
    rng = np.random.default_rng(11)
    near = np.hstack([*pairs, *pairs.transpose(0, 2, 1)])
    total = max(near.sum(), 1)
    words, places = rng.random((PAIRED, TOPICS)) + 0.5, rng.random((near.shape[1], TOPICS)) + 0.5
    joint, places = words / words.sum(), places / places.sum(0)
    for _ in range(steps):
        ratio = near / total / (joint @ places.T + 1e-12)
        words, places = joint * (ratio @ places) + 1e-12, places * (ratio.T @ joint) + 1e-12
        joint, places = words / words.sum(), places / places.sum(0)
    return joint * total


def first_weights(pairs: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each place around a word, how much more often than by chance its distribution (row) meets the word's (column), as logarithms."""
    after = [codes.T @ p @ codes for p in pairs]
    weights = []
    for k in AROUND:
        met = after[-k - 1] if k < 0 else after[k - 1].T
        chance = np.outer(met.sum(1), met.sum(0)) / max(met.sum(), 1)
        weights.append(np.log((met + 0.01 * chance + 1) / (1.01 * chance + 1)))
    return np.vstack(weights)


class WindowNetwork:
    """Predicts the distribution that a word comes from by the words around it."""

    def __init__(self, size: int, pairs: np.ndarray):
        """``size``: how many numbers words can have. ``pairs``: of the most frequent ones (see :func:`count_pairs`)."""
        rng = np.random.default_rng(11)
        inputs = len(AROUND) * TOPICS
        every = np.zeros((size, TOPICS))
        every[:PAIRED] = split_pairs(pairs)
        self.set_counts(every)
        self.set_codes()
        # At first, the words around count as independent signs of the distribution, and the hidden values have no say.
        self.layers = [
            np.hstack([first_weights(pairs, self.codes[:PAIRED]), rng.standard_normal((inputs, HIDDEN)) / np.sqrt(inputs)]).astype("f4"),
            np.concatenate([np.log(self.shares), np.zeros(HIDDEN)]).astype("f4"),
            np.zeros((HIDDEN, TOPICS), "f4"),
        ]

    def set_counts(self, counts: np.ndarray) -> None:
        """Take each word's probability in each distribution from its counts there."""
        self.shares = (counts.sum(0) + 1) / (counts.sum() + TOPICS)
        smooth = counts + SMOOTHING * self.shares
        self.chances = (smooth / smooth.sum(0)).astype("f4")
        self.log_totals = np.log(np.maximum(counts.sum(1), 1))

    def set_codes(self) -> None:
        """Take as inputs how far each word belongs to each distribution. The last code stands for no word."""
        belongs = self.chances * self.shares
        self.codes = np.vstack([belongs / belongs.sum(1, keepdims=True), np.zeros(TOPICS)]).astype("f4")

    def predict(self, numbers: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, hidden values, each distribution's weight, and the words' probabilities in each times these weights."""
        first, bias, second = self.layers
        inputs = self.codes.take(around.ravel(), 0, mode="wrap").reshape(len(around), -1)
        sums = inputs @ first + bias
        hidden = np.tanh(sums[:, TOPICS:])
        weights = np.exp(np.clip(sums[:, :TOPICS] + hidden @ second, -60, 60))
        weights /= (weights @ ONES)[:, None]
        return inputs, hidden, weights, weights * self.chances.take(numbers, 0)

    def fit(self, numbers: np.ndarray, around: np.ndarray) -> np.ndarray:
        """One gradient step; returns how far each word belongs to each distribution."""
        inputs, hidden, weights, joint = self.predict(numbers, around)
        belongs = joint / (joint @ ONES)[:, None]
        error = (weights - belongs) * np.float32(RATE / BATCH)
        errors = np.hstack([error, (error @ self.layers[2].T) * (1 - hidden * hidden)])
        for layer, step in zip(self.layers, (inputs.T @ errors, errors.sum(0), hidden.T @ error), strict=True):
            layer -= step
        return belongs

    def log_probabilities(self, numbers: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of each word's number given the words around it."""
        out = np.empty(len(numbers))
        for at in range(0, len(numbers), BATCH):
            out[at : at + BATCH] = np.log(self.predict(numbers[at : at + BATCH], around[at : at + BATCH])[3] @ ONES)
        return out


def train_round(network: WindowNetwork, numbered: DataFrame) -> np.ndarray:
    """Train on all texts; returns the counts of each number in each distribution.

    Tasks return rows of ``TOPICS`` values: their counts, then their weights times their number of words. Both are summed.
    """
    size, names = len(network.chances), [f"v{k}" for k in range(TOPICS)]
    shared = numbered.sparkSession.sparkContext.broadcast(network)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import copy

        own, counts = copy.deepcopy(shared.value), np.zeros((size, TOPICS))
        for part in (part for batch in batches for part in cut_batch(batch)):
            numbers, around, _ = windows(part)
            if len(numbers):
                belongs = np.concatenate([own.fit(numbers[at : at + BATCH], around[at : at + BATCH]) for at in range(0, len(numbers), BATCH)])
                for k in range(TOPICS):
                    counts[:, k] += np.bincount(numbers, belongs[:, k], size)
        weights = np.concatenate([x.ravel() for x in own.layers]).reshape(-1, TOPICS) * counts.sum()
        values = np.vstack([counts, weights])
        there = np.flatnonzero(values.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), *(pa.array(values[there, k]) for k in range(TOPICS))], names=["place", *names])

    copies = numbered.select("numbers").mapInArrow(learn, "place int, " + ", ".join(f"{name} double" for name in names))
    found = copies.groupBy("place").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    values = np.zeros((size + sum(x.size for x in network.layers) // TOPICS, TOPICS))
    values[found["place"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], 1)
    counts, weights = values[:size], values[size:].ravel()
    if counts.any():
        ends = np.cumsum([x.size for x in network.layers])
        network.layers = [part.reshape(x.shape).astype("f4") for part, x in zip(np.split(weights / counts.sum(), ends[:-1]), network.layers, strict=True)]
    return counts


def train(numbered: DataFrame, known: int) -> WindowNetwork:
    """Train on the numbered words of all texts, ``known`` of which have a number of their own.

    The driver gets the counts of known words and groups, the averaged weights, and the pairs of the most frequent
    words, all of bounded size.
    """
    network = WindowNetwork(known + SHARED, count_pairs(numbered))
    for left in reversed(range(ROUNDS)):
        network.set_counts(train_round(network, numbered))
        if left:
            network.set_codes()
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on all texts and score each of them.

    Returns for each row of ``docs``: doc_id, n_words, log_likelihood (sum over all words) and
    mean_log_likelihood. Null and empty texts have no words, a sum of 0 and a null mean.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs).checkpoint()
    known = known_words(counts)
    numbered = number_words(docs, known).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(train(numbered, len(known)))

    def work(batch: pa.RecordBatch) -> dict:
        numbers, around, bounds = windows(batch)
        logs = shared.value.log_probabilities(numbers, around) - np.where(numbers >= len(known), shared.value.log_totals[numbers], 0)
        return {"row": batch["row"], "doc_id": batch["doc_id"], "n_words": np.diff(bounds), "log_likelihood": np.diff(np.concatenate(([0.0], np.cumsum(logs)))[bounds])}

    scored = map_rows(numbered.select("row", "doc_id", "numbers"), work, "row long, doc_id long, n_words long, log_likelihood double")
    # A word that occurs once adds a logarithm of 0.
    rare = numbered.select("row", F.explode("rare").alias("word")).join(counts.where("n > 1"), "word")
    rare = rare.select("row", F.lit(None).alias("doc_id"), F.lit(None).alias("n_words"), F.log("n").alias("log_likelihood"))
    sums = scored.union(rare).groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("log_likelihood").alias("log_likelihood"))
    return sums.select("doc_id", "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
