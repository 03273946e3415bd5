"""How document filters interact: what each removes in every order, and what it removes alone.

1. Documents are sorted by part and id, in ranges of bounded size. For each part and range, every filter
   keeps a sorted list of the documents that fail it. Documents worth watching (good or toxic ones) have lists too.
2. The lists of a range are merged. From the list with the smallest next entry, the merge takes all entries
   before the next entry of any other list, and finds that point by galloping. So it learns how many
   documents stand in exactly which lists.
3. These numbers are summed over ranges. Every union and difference of lists, and so the effect of each filter at
   any place of any order, is a sum of some of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.copies import with_copies
from orderlake.plans.tables import checkpoint_root

CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: What is counted among the documents that a filter removes.
WATCHED = ("good", "toxic")


def text_rules(texts: list[str | None]) -> dict[str, list[bool]]:
    """Whether each text fails the rules that it alone decides: few words (A), repeated words (B), capitals (C), signs (D)."""
    fails: dict[str, list[bool]] = {rule: [] for rule in "ABCD"}
    for text in texts:
        text = text or ""
        data = text.encode()
        words = data.split()
        fails["A"].append(len(words) < 200)
        fails["B"].append(100 * len(set(words)) < 50 * len(words))
        fails["C"].append(100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text))
        fails["D"].append(len(data.translate(None, SIGNS)) < len(data))
    return fails


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, doc_id and a boolean column for each filter (A to E) and for good and toxic documents.

    Filter E fails texts that a smaller doc_id has. Null texts count as empty, a null language is the part "". Of several labels of one
    document the highest counts; documents without labels are neither good nor toxic.
    """
    rows = with_copies(
        docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")),
        lambda batch: [(t or "").encode() for t in batch["text"].to_pylist()],
        lambda batch: {"part": batch["part"]} | text_rules(batch["text"].to_pylist()),
        "part string, A boolean, B boolean, C boolean, D boolean",
    )
    rows = rows.withColumn("E", F.coalesce(F.col("doc_id") > F.col("keep_id"), F.col("doc_id").isNull() & F.col("keep_id").isNotNull()))
    known = labels.groupBy(F.col("doc_id").alias("of")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    watched = [F.coalesce(name, F.lit(False)).alias(name) for name in WATCHED]
    return rows.join(known, F.col("doc_id") == F.col("of"), "left").select("part", "doc_id", *"ABCDE", *watched)


def posting_lists(rows: DataFrame) -> DataFrame:
    """For each part and id range: first_id, n_rows and ``lists``, one sorted list for each boolean column of ``rows``.

    ``rows`` has part, doc_id and boolean columns. List entries are places in the range's order, so rows with
    the same doc_id stay apart.
    """
    checkpoint_root(rows.sparkSession)
    names = [c for c in rows.columns if c not in ("part", "doc_id")]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.array(batch["part"].to_pylist(), object)
            edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a < b:
                    lists = [np.flatnonzero(batch[n].slice(a, b - a).to_numpy(zero_copy_only=False)) for n in names]
                    yield pa.RecordBatch.from_pydict(
                        {"part": [parts[a]], "first_id": batch["doc_id"].slice(a, 1), "n_rows": [b - a], "lists": pa.array([lists], pa.list_(pa.list_(pa.int32())))}
                    )

    # The rows are small, and sampling the ranges reads them once more.
    ordered = rows.checkpoint().repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return ordered.mapInArrow(collect, "part string, first_id long, n_rows long, lists array<array<int>>")


def gallop(entries: list[int], at: int, limit: int) -> int:
    """First place from ``at`` on whose entry is ``limit`` or more, by steps that double and then a binary search."""
    step = 1
    while at + step < len(entries) and entries[at + step] < limit:
        at, step = at + step, 2 * step
    return bisect_left(entries, limit, at, min(at + step, len(entries)))


def combination_sizes(lists: list[list[int]]) -> Counter:
    """How many entries stand in exactly which of the sorted lists; bit k of a key means list k."""
    sizes: Counter = Counter()
    places = [0] * len(lists)
    heads = {k: entries[0] for k, entries in enumerate(lists) if entries}
    while heads:
        smallest = min(heads.values())
        first = [k for k, head in heads.items() if head == smallest]
        if len(first) == 1:
            k = first[0]
            limit = min((head for other, head in heads.items() if other != k), default=lists[k][-1] + 1)
            end = gallop(lists[k], places[k], limit)
            sizes[1 << k] += end - places[k]
            places[k] = end
        else:
            sizes[sum(1 << k for k in first)] += 1
            for k in first:
                places[k] += 1
        for k in first:
            if places[k] < len(lists[k]):
                heads[k] = lists[k][places[k]]
            else:
                del heads[k]
    return sizes


def count_combinations(lists: DataFrame) -> DataFrame:
    """part, combination (a bit for each list; 0 for rows in none) and n, summed over all ranges."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["part", "n_rows", "lists"]).to_pylist():
                sizes = combination_sizes(row["lists"])
                sizes[0] = row["n_rows"] - sum(sizes.values())
                yield pa.RecordBatch.from_pydict({"part": [row["part"]] * len(sizes), "combination": list(sizes), "n": list(sizes.values())})

    return lists.mapInArrow(merge, "part string, combination long, n long").groupBy("part", "combination").agg(F.sum("n").alias("n"))


def order_effects(sizes: Counter, filters: str) -> list[tuple]:
    """filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost and shapley for every order of the filters."""
    bits = {f: 1 << k for k, f in enumerate(filters)}
    every = (1 << len(filters)) - 1
    good, toxic = (1 << (len(filters) + k) for k in range(len(WATCHED)))
    within = lambda chosen, others, also=0: sum(n for c, n in sizes.items() if c & chosen and not c & others and c & also == also)
    total = sum(sizes.values())
    # A filter removes a document if it comes first among those that the document fails: in one order of so many.
    shapley = {f: sum(n * factorial(len(filters)) // (c & every).bit_count() for c, n in sizes.items() if c & bit) for f, bit in bits.items()}
    rows, known = [], {}
    for order in permutations(filters):
        before = 0
        for step, f in enumerate(order, 1):
            if (f, before) not in known:
                removed = within(bits[f], before)
                known[f, before] = (
                    total - within(before | bits[f], 0), removed, within(bits[f], 0) - removed, within(bits[f], every & ~bits[f]),
                    within(bits[f], before, good), within(bits[f], before, toxic), shapley[f],
                )
            rows.append(("".join(order), step, *known[f, before]))
            before |= bits[f]
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """The effect of every filter at every place of every order, for each language.

    Returns part, filter_order, step (from 1), and counts of documents of the part: kept after this step, removed by
    it, redundant (fail this filter but were removed earlier), unique_fails (fail this filter alone), good_lost and
    toxic_lost among the removed, and shapley (removed by this filter, summed over all orders). Rows with the
    same doc_id count one by one. No documents give no rows. ``failures`` says how odd values are read.
    """
    combinations = count_combinations(posting_lists(failures(docs, labels)))
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = order_effects(Counter({s["combination"]: s["n"] for s in part["sizes"]}), filters)
                columns = dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))
                yield pa.RecordBatch.from_pydict({"part": [part["part"]] * len(rows)} | columns | {"step": pa.array(columns["step"], pa.int32())})

    # A part has at most one row for each combination of lists.
    of_part = combinations.groupBy("part").agg(F.collect_list(F.struct("combination", "n")).alias("sizes"))
    return of_part.mapInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names[2:]))
