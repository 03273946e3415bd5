"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word runs. For each of many hash functions, the smallest value over the
set is kept on an exponential scale: register k stands for values between two powers of a base close to
1. Sketches of parts can be merged by their maxima, and equal registers are frequent in similar sets.

1. Documents with the same set form one node.
2. Registers are joined into bands. Nodes that share a band are candidates.
3. From two sketches, the similarity of the sets is estimated by maximum likelihood. Pairs that are
   far below the limit are dropped.
4. The rest is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import label_by_bands
from orderlake.llm.sieve import sift
from orderlake.llm.texts import constants, free_name, map_rows, mix, word_hashes
from orderlake.plans.tables import checkpoint_root

SHINGLE = 5
#: Two documents are linked if 100 * shared runs >= LIMIT * runs of both.
LIMIT = 75
BANDS, ROWS = 33, 6
BASE, RATE = 1.001, 20.0
#: Pairs are dropped only if their estimate is this far below the limit, over five standard errors.
MARGIN = 0.16

_WEIGHTS = constants(SHINGLE, 3)
_FUNCTIONS = constants(BANDS * ROWS, 4)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of the five-word runs; fewer words make one run, none an empty set."""
    n = len(words)
    if n < SHINGLE:
        return mix((words * _WEIGHTS[:n]).sum(keepdims=True) + np.uint64(n)) if n else words
    runs = n - SHINGLE + 1
    total = words[:runs] * _WEIGHTS[0]
    for k in range(1, SHINGLE):
        total = total + words[k : k + runs] * _WEIGHTS[k]
    return np.unique(mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty."""
    least = np.full(len(_FUNCTIONS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1000):
        np.minimum(least, (shingles[at : at + 1000] * _FUNCTIONS[:, None]).min(1), out=least)
    smallest = -np.log1p(-np.minimum((least.astype("f8") + 0.5) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype("<u2")


def likely_similarity(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """Similarity of pairs of sets at which their registers (rows of two matrices) are most likely."""
    above, below = (one > other).sum(1)[:, None], (one < other).sum(1)[:, None]
    equal = one.shape[1] - above - below
    u = (n_one / (n_one + n_other))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None] * np.minimum(u / v, v / u)
    differ = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)
    up, down = differ(u - v * grid), differ(v - u * grid)
    fit = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return grid[np.arange(len(grid)), fit.argmax(1)]


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, n_shingles, set_id and sketch of every whole text. Documents with equal sets have one set_id."""

    def work(batch):
        words, bounds = word_hashes([(t or "").encode().lower() for t in batch["text"].to_pylist()])
        sets = [shingle_set(words[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        return {
            "doc_id": batch["doc_id"],
            "text_id": batch["text_id"],
            "n_shingles": [len(s) for s in sets],
            "set_id": [int(mix(s + _WEIGHTS[0]).sum().view(np.int64)) if len(s) else None for s in sets],
            "sketch": [registers(s).tobytes() if len(s) else None for s in sets],
        }

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    return map_rows(rows, work, "doc_id long, text_id long, n_shingles long, set_id long, sketch binary")


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """set_id and runs, the whole set, of each of the nodes."""
    wanted = nodes.select("set_id", F.xxhash64("doc_id", "text_id").alias("row"))
    rows = docs.where("text is not null").select(F.xxhash64("doc_id", F.xxhash64("text")).alias("row"), "text")
    # Most documents resemble no other one, so their texts aren't exchanged. Repeated rows are one.
    texts = sift(rows, "row", wanted.select("row")).dropDuplicates(["row"]).join(wanted, "row").select("set_id", "text")

    def full(batch):
        words, bounds = word_hashes([t.encode().lower() for t in batch["text"].to_pylist()])
        return {"set_id": batch["set_id"], "runs": [shingle_set(words[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:], strict=False)]}

    return map_rows(texts, full, "set_id long, runs array<long>")


def confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set_ids that are similar enough: first by sketch, then on full sets."""
    sketches = nodes.select("set_id", "n_shingles", "sketch")
    side = lambda name: sketches.toDF(name, f"n_{name}", f"sketch_{name}")

    def estimate(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (np.frombuffer(b"".join(batch[f"sketch_{x}"].to_pylist()), "<u2").reshape(batch.num_rows, -1) for x in "ab")
            found = likely_similarity(one, other, *(batch[f"n_{x}"].to_numpy().astype("f8") for x in "ab"))
            yield batch.select(["a", "b"]).filter(pa.array(found >= LIMIT / 100 - MARGIN))

    possible = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * LIMIT
    likely = pairs.join(side("a"), "a").join(side("b"), "b").where(possible).mapInArrow(estimate, "a long, b long").checkpoint()
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    sets = sift(sets, "set_id", likely.select(F.explode(F.array("a", "b"))))
    both = likely.join(sets.toDF("a", "runs_a"), "a").join(sets.toDF("b", "runs_b"), "b")
    return both.where(100 * shared >= LIMIT * (F.size("runs_a") + F.size("runs_b") - shared)).select("a", "b")


def group_documents(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns for each row of ``docs``: doc_id, text_id (a hash of the text), n_shingles, component_id (smallest
    doc_id of its group) and kept (doc_id is that one). Null and empty texts have no runs and form groups of their own. Rows with
    the same doc_id are compared by their texts like any others. Null ids never name a group that has
    another id.
    """
    checkpoint_root(docs.sparkSession)
    sketched = sketch_documents(docs).checkpoint()
    nodes = sketched.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id", "n_shingles", "sketch")).alias("x")).select("set_id", "x.*").checkpoint()
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("sketch", k * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    members = nodes.select(F.col("set_id").alias("node"), F.explode(bands).alias("band"))

    def prepare(near: DataFrame) -> Callable[[DataFrame], DataFrame]:
        close = sift(nodes, "set_id", near).join(near, F.col("set_id") == F.col("node")).drop("node").checkpoint()
        sets = full_sets(docs, close).checkpoint()
        return lambda pairs: confirmed(pairs, close, sets)

    groups = label_by_bands(members, prepare)
    labelled = sketched.join(groups, F.col("set_id") == F.col("node"), "left").withColumn("label", F.coalesce("component", "set_id"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    grouped = labelled.join(smallest, "label", "left").withColumn("component_id", F.coalesce("smallest", "doc_id"))
    return grouped.select("doc_id", "text_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, of each group of near-duplicates the document with the smallest doc_id alone.

    Repeated rows count once. Documents without words stay, and so do those of groups without any id.
    """
    row, kept_row = free_name(docs, "row"), free_name(docs, "kept_row")
    kept = group_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.xxhash64("doc_id", "text_id").alias(kept_row))
    keyed = docs.withColumn(row, F.xxhash64("doc_id", F.xxhash64("text")))
    return keyed.join(kept, F.col(row) == F.col(kept_row), "left_semi").dropDuplicates([row]).drop(row)
