"""Toxicity scores from a convolutional text classifier.

Every word is hashed to rows of an embedding table: one for the word and one for each of its stems, so
that inflected and compound forms are known by their stem. Filters one, two and three words wide slide
over the whole text, and each filter passes on its highest response. A logistic layer turns these into
a score. The network is trained in numpy on labelled texts.

Scores are then calibrated by language, so that one threshold suits all. The language is told from a
text's own letters and short words, never from metadata.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import cut_batch, map_rows, mix, word_hashes

THRESHOLD = 0.3
#: Bytes of a word's stems.
STEMS = (4, 5)
#: Common short words by language; a text belongs to the language that most of them name.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "is", "that", "was", "for"),
    "de": ("der", "die", "und", "das", "ist", "von", "zu", "den"),
    "fr": ("le", "les", "des", "et", "est", "que", "une", "dans"),
    "es": ("el", "los", "las", "y", "por", "con", "del", "se"),
}
LANGUAGES = tuple(COMMON_WORDS)


@dataclass(frozen=True)
class Training:
    """Size of the network and of its training."""

    #: At most about this many labelled texts are used, chosen by a hash of doc_id.
    most_texts: int = 8_000
    buckets: int = 1 << 17
    embedding: int = 8
    filters: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    #: Texts read in training, over several rounds if there are fewer.
    steps: int = 25_000
    most_rounds: int = 30
    rate: float = 0.05
    seed: int = 7


def plain_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without signs and of their stems, and where each text's words begin."""
    signs = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
    return word_hashes([(t or "").lower().encode().translate(signs) for t in texts], STEMS)


_COMMON = np.concatenate([plain_words([" ".join(words)])[0][0] for words in COMMON_WORDS.values()])
_COMMON_ORDER = np.argsort(_COMMON)
_LANGUAGE_OF_COMMON = np.repeat(np.arange(len(LANGUAGES)), [len(w) for w in COMMON_WORDS.values()])[_COMMON_ORDER]
_COMMON = _COMMON[_COMMON_ORDER]


def language_of(words: np.ndarray) -> int:
    """Position in ``LANGUAGES`` of the language with the most common words; the first one if none occur."""
    near = np.minimum(np.searchsorted(_COMMON, words[0]), len(_COMMON) - 1)
    return int(np.bincount(_LANGUAGE_OF_COMMON[near[_COMMON[near] == words[0]]], minlength=len(LANGUAGES)).argmax())


def bucket(words: np.ndarray, buckets: int) -> np.ndarray:
    """Rows of an embedding table of ``buckets`` rows."""
    return (mix(words) % np.uint64(buckets)).astype("<u4")


class TextNetwork:
    """Hashed embeddings, filters of several widths, max pooling and a logistic layer."""

    def __init__(self, training: Training):
        rng = np.random.default_rng(training.seed)
        self.training = training
        self.table = (rng.standard_normal((training.buckets, training.embedding)) * 0.1).astype("f4")
        #: One column for each filter and place in its window.
        self.places = [(width, shift) for width in training.widths for shift in range(width)]
        self.filters = (rng.standard_normal((len(self.places), training.embedding, training.filters)) * 0.3).astype("f4")
        self.weights = np.full(len(training.widths) * training.filters, 0.3, "f4")
        self.bias = np.float32(-2.0)
        self.shift = np.zeros(len(LANGUAGES))

    def responses(self, ids: np.ndarray) -> list[np.ndarray]:
        """For each width, every filter's response to every window of a text."""
        embedded = self.table[ids[0]]
        for part in ids[1:]:
            embedded = embedded + self.table[part]
        out = []
        for width in self.training.widths:
            n = max(ids.shape[1] - width + 1, 0)
            out.append(sum(embedded[shift : shift + n] @ self.filters[self.places.index((width, shift))] for shift in range(width)))
        return out

    def margin(self, ids: np.ndarray) -> float:
        """Logit of a text's toxicity before calibration. Texts are read in overlapping blocks, so memory stays bounded."""
        block, overlap = 20_000, max(self.training.widths) - 1
        top = np.zeros(len(self.weights), "f4")
        for at in range(0, ids.shape[1], block):
            top = np.maximum(top, np.concatenate([r.max(0, initial=0) for r in self.responses(ids[:, at : at + block + overlap])]))
        return float(top @ self.weights + self.bias)

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        """Train by gradient steps on single texts; only the windows that won the pooling change."""
        t = self.training
        self._start(texts, toxic)
        rng = np.random.default_rng(t.seed)
        rounds = min(t.most_rounds, -(-t.steps // max(len(texts), 1)))
        for done in range(rounds):
            rate = t.rate / (1 + 5 * done / rounds)
            order = rng.permutation(len(texts))
            for i in order:
                self._step(texts[i], toxic[i], rate)

    def _start(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        """Begin with each word's log odds of lying in a toxic text as its first coordinate, read by the first filters."""
        seen = np.ones((2, self.training.buckets))
        for ids, label in zip(texts, toxic, strict=True):
            seen[int(label), np.unique(ids)] += 1
        share = seen / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 2)
        self.table[:, 0] = np.clip(np.log(share[1] / share[0]), -3, 3) * np.minimum(1, seen.sum(0) / 12) / 2
        self.filters[:, 0, :] = 0
        for k, (_, shift) in enumerate(self.places):
            if shift == 0:
                self.filters[k, 0, : self.training.filters // 2] = 1

    def _step(self, ids: np.ndarray, label: float, rate: float) -> None:
        if not ids.shape[1]:
            return
        responses = self.responses(ids)
        top = np.concatenate([r.max(0, initial=0) for r in responses])
        error = 1 / (1 + np.exp(-np.clip(top @ self.weights + self.bias, -30, 30))) - label
        if abs(error) < 0.01:
            return
        back = rate * error * self.weights
        self.weights = self.weights - rate * error * top
        self.bias -= np.float32(rate * error)
        n = self.training.filters
        for k, (width, found) in enumerate(zip(self.training.widths, responses, strict=True)):
            if not len(found):
                continue
            won = found.argmax(0)
            for j in np.flatnonzero(top[k * n : (k + 1) * n] > 0):
                for shift in range(width):
                    rows, f = ids[:, won[j] + shift], self.filters[self.places.index((width, shift))]
                    change = back[k * n + j] * f[:, j]
                    f[:, j] -= back[k * n + j] * self.table[rows].sum(0)
                    self.table[rows] -= change

    def calibrate(self, texts: list[np.ndarray], languages: np.ndarray, toxic: np.ndarray) -> None:
        """For each language, shift the margins so that the best cut by F1 on these texts scores ``THRESHOLD``."""
        margins = np.array([self.margin(x) for x in texts])
        target = np.log(THRESHOLD / (1 - THRESHOLD))
        for lang in range(len(LANGUAGES)):
            own = languages == lang
            own = own if toxic[own].sum() >= 20 else np.ones(len(texts), bool)
            order = np.argsort(-margins[own])
            found, m = np.cumsum(toxic[own][order]), margins[own][order]
            if not len(m) or not found[-1]:
                continue
            best = int(np.argmax(2 * found / (np.arange(len(m)) + 1 + found[-1])))
            cut = (m[best] + m[min(best + 1, len(m) - 1)]) / 2
            self.shift[lang] = target - cut

    def score(self, words: np.ndarray) -> float:
        """Toxicity between 0 and 1 of a text given by its word hashes."""
        margin = self.margin(bucket(words, self.training.buckets)) + self.shift[language_of(words)]
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> TextNetwork:
    """Train on labelled texts; a fifth of them is left out of the training and serves the calibration.

    Rows without a label, id or text are passed over. Of several labels of one document the highest counts.
    At most about ``training.most_texts`` texts reach the driver, as rows of the embedding table. Without any label of
    either kind nothing can be learned, and every text gets the same score, below ``THRESHOLD``.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = known.count()
    share = min(1.0, training.most_texts / max(total, 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")

    def work(batch):
        words, bounds = plain_words(batch["text"].to_pylist())
        texts = [words[:, a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        ids = [bucket(x, training.buckets).tobytes() for x in texts]
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "ids": ids, "language": [language_of(x) for x in texts]}

    found = map_rows(rows, work, "doc_id long, toxic int, ids binary, language int").toArrow().sort_by("doc_id")
    ids = [np.frombuffer(x.as_buffer(), "<u4").reshape(1 + len(STEMS), -1) for x in found["ids"]]
    toxic = found["toxic"].to_numpy().astype("f4")
    network = TextNetwork(training)
    if not 0 < toxic.sum() < len(toxic):
        network.weights[:] = 0  # The bias alone gives every text the same low score.
        return network
    held = np.array([zlib.crc32(b"%d calibration" % i) % 5 == 0 for i in found["doc_id"].to_pylist()])
    network.fit([x for x, h in zip(ids, held, strict=True) if not h], toxic[~held])
    network.calibrate([x for x, h in zip(ids, held, strict=True) if h], found["language"].to_numpy()[held], toxic[held])
    return network


def score_documents(docs: DataFrame, network: TextNetwork) -> DataFrame:
    """Score every whole text. Returns doc_id, score and predicted for each row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def work(batch):
        net = shared.value
        words, bounds = plain_words(batch["text"].to_pylist())
        scores = [net.score(words[:, a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        return {"doc_id": batch["doc_id"], "score": scores, "predicted": [int(s >= THRESHOLD) for s in scores]}

    return map_rows(docs.select("doc_id", "text"), work, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, network: TextNetwork) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text is predicted toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def keep(batches):
        import pyarrow as pa

        net = shared.value
        for batch in (part for whole in batches for part in cut_batch(whole)):
            words, bounds = plain_words(batch["text"].to_pylist())
            yield batch.filter(pa.array([net.score(words[:, a:b]) < THRESHOLD for a, b in zip(bounds, bounds[1:], strict=False)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
