"""Exact copies, filter interactions and spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from orderlake.llm import copies, interactions, spelling

SCHEMA = "doc_id long, text string, lang string, hash int, part int, content string, keep_id int, n int"
LAST = 1 << 62


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies that differ in white space, repeated rows, nulls, empty and long texts, signs and capitals."""
    rng = random.Random(3)
    words = ["letter", "leter", "lettre", "Letters", "garden", "gardens", "gardn", "été", "soleil", "soleils", "NORTH", "a", "is"]
    texts = [None, "", " ", "\t\n", "one  two", "one two", "one\ttwo ", "x" * 5000, "word " * 9000, "50 % off & more", "SHOUT loud"]
    texts += [" ".join(rng.choices(words, range(13, 0, -1), k=rng.choice([20, 150, 220, 400]))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(500)}" for _ in range(260)) for _ in range(20)]
    texts += [texts[20]] * 30 + [texts[21].replace(" ", "\n")] * 3
    made = [(i * 7 % 1000, t, ["en", "de", None][i % 3], 1, 2, "x", 3, 4) for i, t in enumerate(texts)]
    return [*made, made[30], (None, texts[20], None, None, None, None, None, None), (None, "alone", "en", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def smallest_ids(rows: list[tuple], texts: list[str]) -> dict[str, int]:
    first: dict[str, int] = {}
    for r, t in zip(rows, texts, strict=True):
        first[t] = min(first.get(t, LAST), LAST if r[0] is None else r[0])
    return first


@pytest.mark.parametrize("hashed", [copies.content_hash, lambda content, attempt: copies.content_hash(content, attempt)[: 1 + attempt * 15]], ids=["whole hash", "hash with clashes"])
def test_copies(docs, no_docs, rows, hashed):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    first, size = smallest_ids(rows, texts), Counter(texts)
    number = lambda i: LAST if i is None else i
    expected = [(number(r[0]), first[t], size[t], number(r[0]) == first[t], hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(rows, texts, strict=True)]
    found = [(number(r.doc_id), number(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in copies.group_copies(docs, hashed).collect()]
    assert sorted(found) == sorted(expected)
    assert copies.group_copies(no_docs, hashed).collect() == []


def test_one_row_of_equal_texts_stays(docs, rows):
    left = copies.without_copies(docs)
    assert left.columns == docs.columns
    texts = [re.sub(r"\s+", " ", r.text or "") for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"\s+", " ", r[1] or "") for r in rows})


def test_filter_interactions(spark, docs, no_docs, rows):
    rng = random.Random(4)
    made = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 1000, 2)]
    labels = spark.createDataFrame([*made, (None, 1, 1)], "doc_id long, quality int, toxic int")
    label = {i: (q == 1, t == 1) for i, q, t in made}
    texts = [r[1] or "" for r in rows]
    first, documents = smallest_ids(rows, texts), []
    for r, t in zip(rows, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search("[#$%&*|]", t)), "E": (LAST if r[0] is None else r[0]) > first[t],
        }
        documents.append((r[2] or "", {f for f, x in fails.items() if x}, *label.get(r[0], (False, False))))
    expected, shapley = {}, Counter()
    for part in {d[0] for d in documents}:
        for order in permutations("ABCDE"):
            left = [d for d in documents if d[0] == part]
            everything = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = [d for d in everything if f in d[1]]
                shapley[part, f] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(d[1] == {f} for d in failing), sum(d[2] for d in gone), sum(d[3] for d in gone))
    found = interactions.audit_filters(docs, labels).collect()
    assert len(found) == 3 * 600
    for r in found:
        assert tuple(r)[3:] == (*expected[r.part, r.filter_order, r.step], shapley[r.part, r.filter_order[r.step - 1]])
    assert interactions.audit_filters(no_docs, labels).collect() == []


def test_merged_lists_count_every_entry_once():
    rng = random.Random(5)
    for _ in range(50):
        lists = [sorted(rng.sample(range(200), rng.choice([0, 1, 20, 150]))) for _ in range(4)]
        expected = Counter(sum(1 << k for k, x in enumerate(lists) if i in x) for i in range(200))
        del expected[0]
        assert interactions.combination_sizes(lists) == expected


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants(spark, no_docs):
    rng = random.Random(6)
    stems = ["".join(rng.choice("aeiostné") for _ in range(rng.randint(4, 9))) for _ in range(40)]
    words = []
    for stem in stems:
        k = rng.randrange(len(stem))
        words += [stem, stem[:k] + stem[k + 1 :], stem[:k] + rng.choice("aeiost") + stem[k + 1 :], stem[:k] + rng.choice("aeioÉ") + stem[k:], stem.upper()]
    texts = [(rng.choice([None, *range(200)]), "; ".join(rng.choices(words, [1 / (k % 5 + 1) for k in range(len(words))], k=60))) for _ in range(150)]
    texts += [(1, None), (2, ""), (3, "aaaaaaa " * 500 + "aaaaaa " * 100 + "aaaaaaaa " * 100)]
    n: Counter = Counter()
    for i, text in texts:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            n[run] += 1
    n = Counter({w: m for w, m in n.items() if len(w) >= 5 and m >= 3})
    form, near = {}, {}
    for w in n:
        near[w] = [x for x in n if one_apart(w, x)]
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    expected = [(w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else -1) for w in n]
    found = spelling.group_variants(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, -1 if r.form_n is None else r.form_n) for r in found) == sorted(expected)
    assert sum(r.form is not None for r in found) > 10
    assert spelling.group_variants(no_docs).collect() == []
