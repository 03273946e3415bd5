"""Operators on documents against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from orderlake.llm import bpe, fertility, licenses, likelihood, lines, near_duplicates, packing, passages, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk int, row int, removed int"


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared lines and phrases, repeated rows, nulls, empty and long texts."""
    rng = random.Random(5)
    base = [sentence(rng, 60) for _ in range(6)]
    texts = [None, "", " \n\t", "one two", "One two", "\0\0", "x" * 3000, "a b " * 9000, "<|endoftext|> under the MIT license, CC BY-NC."]
    for text in base:
        words = text.split()
        texts += [text, text, " ".join([*words[:30], "new", *words[31:]]), text + "\n" + base[0], "first line\n" + text + "\nunder the MIT license"]
    made = [(i, t, "en" if i % 3 else None, None, None, 1, 2, 3) for i, t in enumerate(texts)]
    return [*made, made[9], (None, base[1], None, None, None, None, None, None), (3, base[2], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, no_docs, rows):
    last = 1 << 62
    texts = [(last if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    smallest: dict[bytes, int] = {}
    for i, t in texts:
        for k in range(len(t) - 49):
            smallest[t[k : k + 50]] = min(i, smallest.get(t[k : k + 50], last))
    expected = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 49):
            if smallest[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        expected.append((i, len(t), int(gone.sum()), int((gone[:-1] & ~np.insert(gone[:-2], 0, False)[: len(t)]).sum()) if t else 0, hashlib.sha256(kept).hexdigest()))
    found = [(last if r[0] is None else r[0], *r[1:]) for r in passages.digest_remaining(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert passages.without_repeated_passages(docs).columns == docs.columns
    assert passages.digest_remaining(no_docs).collect() == []


def test_near_duplicates(docs, no_docs, rows):
    sets = []
    for _, t, *_ in rows:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    last = 1 << 62
    ids = [last if r[0] is None else r[0] for r in rows]
    expected = sorted((ids[i], len(sets[i]), min(ids[j] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows)))
    found = near_duplicates.group_documents(docs).collect()
    assert sorted((last if r.doc_id is None else r.doc_id, r.n_shingles, last if r.component_id is None else r.component_id) for r in found) == expected
    kept = near_duplicates.first_of_groups(docs)
    assert kept.columns == docs.columns and kept.count() < len(rows)
    assert near_duplicates.group_documents(no_docs).collect() == []


def test_repeated_lines(docs, no_docs):
    found = {r.doc_id: r for r in lines.without_repeated_lines(docs).where("doc_id is not null and doc_id != 3").collect()}
    assert found[0].text is None and found[1].text == "" and found[9].n_removed_lines == 0
    assert found[10].text == "" and found[11].text == "", "a copy and a near copy of an earlier line go"
    assert found[13].text == "first line\nunder the MIT license"
    assert lines.without_repeated_lines(no_docs).collect() == []


def test_lines_that_differ_in_one_word_are_repeated(spark):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    pairs = []
    for k in range(60):
        words = [word(rng.randint(3, 7)) for _ in range(30)]
        # A changed word of 2 letters leaves 0.8 of the runs in 60 characters, one of 5 letters in 90.
        shortest, changed = [(62, 2), (90, 5)][k % 2]
        words[5] = word(changed)
        while len(" ".join(words[:-1])) >= shortest:
            words.pop()
        pairs.append((" ".join(words), " ".join([*words[:5], word(changed), *words[6:]])))
    assert all(60 <= len(a) <= 120 for a, _ in pairs)
    rows = [(i, a) for i, (a, _) in enumerate(pairs)] + [(100 + i, b) for i, (_, b) in enumerate(pairs)]
    found = {r.doc_id: r.n_removed_lines for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(found[i] for i in range(60)), "different lines stay"
    assert sum(found[100 + i] for i in range(60)) >= 57


def test_lines_are_compared_by_characters(spark):
    """One of 50 characters differs, each of which takes four bytes; a line of four characters is one run."""
    signs = [chr(0x1F600 + i) for i in range(50)]
    texts = [(1, "".join(signs)), (2, "".join(["x", *signs[1:]])), (3, "".join([*signs[:25], "x", *signs[26:]])), (4, "abcd")]
    known = lines.measured_lines(spark.createDataFrame(texts, "line_id long, line string"), spark.range(1, 5).toDF("node"))
    assert {r.line_id: r.n for r in known.collect()} == {1: 46, 2: 46, 3: 46, 4: 1}
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (1, 4)], "a long, b long")
    assert sorted(map(tuple, lines.confirmed(pairs, known).collect())) == [(1, 2), (1, 3)]


def test_codec_equals_library(docs, no_docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(str(vocabulary("byte_bpe_50k.json")))
    expected = []
    for i, t, *_ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        expected.append((str(i), ids, library.decode(ids, skip_special_tokens=False)))
    text = vocabulary("byte_bpe_50k.json").read_text()
    found = bpe.encode_documents(docs, text).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.tokens, "<u4").tolist(), r.decoded) for r in found) == sorted(expected)
    assert bpe.digest_documents(no_docs, text).collect() == []


def test_word_tokens_equal_the_library(rows):
    encode = packing.WordTokenizer(vocabulary("word_bpe_49k.json").read_text())
    rng = random.Random(3)
    signs = "ab1 .'sté\xa0\x85\n\t\x1f\x00Ω中ß½²ªµŉİ!-<|>\u0300tion the "
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in [*texts, *(" ".join(texts[i : i + 20]) for i in range(0, 400, 20)), *(r[1] or "" for r in rows)]:
        assert encode(text).tolist() == [*encode.model.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT]


def test_packing(docs, no_docs, rows):
    text = vocabulary("word_bpe_49k.json").read_text()
    found = packing.pack_documents(docs, text, capacity=512).collect()
    held: dict[int, list] = {}
    for r in found:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    first_fit: list[int] = []
    for n in sorted((r.length for r in found), reverse=True):
        at = next((k for k, space in enumerate(first_fit) if space >= n), None)
        if at is None:
            first_fit.append(512 - n)
        else:
            first_fit[at] -= n
    assert len(held) <= len(first_fit)
    assert len({(r.doc_id, r.piece) for r in found}) >= len(rows) - 2
    assert packing.pack_documents(no_docs, text).collect() == []


def test_best_fit_uses_every_piece_once():
    counts = {700: 5, 300: 9, 24: 40, 1000: 2}
    for bins in (packing.best_fit(counts, Counter(), 1024), packing.evolve(counts, [], 1024, packing.Evolution(), 3)):
        used: Counter = Counter()
        for layout, many in bins.items():
            assert sum(a * b for a, b in layout) <= 1024
            used.update({length: copies * many for length, copies in layout})
        assert used == counts


def test_license_phrases(docs, no_docs, rows):
    expected = []
    for i, t, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        expected.append((str(i), len(words), len(places), str(min(places, default=[None])[0]), ",".join(sorted({x for _, x in places}))))
    found = licenses.scan_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_base, str(r.first_word), r.base_labels) for r in found) == sorted(expected)
    assert licenses.scan_documents(no_docs).collect() == []


def test_license_text_with_changed_words_is_found(spark):
    words = licenses.PASSAGES["mit-text"].split()
    text = " ".join([*words[:20], "really", *words[20:30], *words[31:]])
    found = licenses.scan_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == "mit-text" and found.base_labels == "" and 0.6 <= found.score <= 1


def test_license_text_with_words_put_in_is_found(spark):
    words = licenses.PASSAGES["mit-text"].split()
    text = " ".join([*words[:22], "one", "two", "three", "four", "five", "six", *words[22:]])
    found = licenses.scan_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == "mit-text" and found.score > 0.9


def test_repeated_part_of_a_license_text_counts_once(spark):
    text = "this work is licensed under " * 4
    found = licenses.scan_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == "" and found.score == 0


def test_fertility_rejects_encoded_text(spark, no_docs):
    rng = random.Random(1)
    prose = [(i, " ".join(rng.choice(["the", "house", "river", "green", "walks", "under", "seven", "trees", "often", "quietly", "stone", "bread", "yellow", "winter", "before", "sings", "table", "road", "small", "wind"]) for _ in range(200)), "en") for i in range(40)]
    encoded = (99, " ".join("".join(rng.choice("0123456789ABCDEFx") for _ in range(12)) for _ in range(200)), "en")
    model = vocabulary("piece_bpe_32k.model").read_bytes()
    found = {r.doc_id: r for r in fertility.judge_texts(spark.createDataFrame([*prose, encoded, (100, None, None)], "doc_id long, text string, lang string"), model).collect()}
    assert not found[99].base_failed and not found[99].kept and found[100].n_words == 0 and found[100].base_failed
    assert sum(found[i].kept for i in range(40)) >= 38
    assert fertility.judge_texts(no_docs, model).collect() == []


def test_fertility_rejects_a_large_source_of_encoded_text(spark):
    rng = random.Random(8)
    usual = ["the", "house", "river", "green", "walks", "under", "seven", "trees", "often", "quietly", "stone", "bread", "yellow", "winter", "before", "sings", "table", "road", "small", "wind"]
    prose = [(i, " ".join(rng.choice(usual) for _ in range(200)), "en", f"site{i % 4}") for i in range(200)]
    # Random characters made up for the test, a third of all rows.
    encoded = [(1000 + i, " ".join("".join(rng.choice("0123456789ABCDEFx") for _ in range(12)) for _ in range(200)), "en", "dump") for i in range(100)]
    docs = spark.createDataFrame(prose + encoded, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.kept for r in fertility.judge_texts(docs, vocabulary("piece_bpe_32k.model").read_bytes()).collect()}
    assert sum(found[i] for i in range(200)) >= 190
    assert not any(found[1000 + i] for i in range(100))


def test_likelihood_prefers_usual_order(spark, no_docs):
    usual = " ".join(["north wind blows over cold hills tonight"] * 40)
    words = usual.split()
    random.Random(2).shuffle(words)
    rows = [(i, usual) for i in range(150)] + [(900, " ".join(words)), (901, None)]
    found = {r.doc_id: r for r in likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].mean_log_likelihood > found[900].mean_log_likelihood + 1
    assert found[901].n_words == 0 and found[901].log_likelihood == 0 and found[901].mean_log_likelihood is None
    assert likelihood.score_documents(no_docs).collect() == []


def test_likelihood_of_unknown_words_is_below_prose(spark):
    rng = random.Random(6)
    usual = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(6000)]
    often = [1 / (k + 10) for k in range(len(usual))]
    rows = [(i, " ".join(rng.choices(usual, often, k=200))) for i in range(400)]
    rows += [(900 + i, " ".join("".join(rng.choice("qrstuvwxyz") for _ in range(12)) for _ in range(200))) for i in range(5)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    found = {r.doc_id: r.mean_log_likelihood for r in likelihood.score_documents(docs).collect()}
    assert min(found[i] for i in range(400)) > max(found[900 + i] for i in range(5)) + 1


@pytest.mark.parametrize("parts", [1, 6])
def test_likelihood_uses_surrounding_words_in_new_texts(spark, parts):
    rng = random.Random(9)
    # Three made-up languages with some words in common.
    words = [["".join(rng.choice(letters) for _ in range(5)) for _ in range(300)] + ["in", "a", "so"] * 10 for letters in ("abcde", "fghij", "klmno")]
    rows = [(i, " ".join(rng.choices(words[i % 3], k=150))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    train, new = docs.where("doc_id < 480"), docs.where("doc_id >= 480")
    known = likelihood.known_words(likelihood.count_words(train))
    network = likelihood.train(likelihood.number_words(train, known), len(known))
    numbers, around, _ = likelihood.windows(likelihood.number_words(new, known).toArrow().combine_chunks().to_batches()[0])
    frequencies = network.log_totals - np.log(480 * 150)
    assert len(numbers) == 120 * 150
    assert network.log_probabilities(numbers, around).mean() > frequencies[numbers].mean() + 0.8
    # All probabilities of one place add up to 1.
    everything = np.arange(len(known) + likelihood.SHARED)
    assert np.exp(network.log_probabilities(everything, np.repeat(around[5:6], len(everything), 0))).sum() == pytest.approx(1, abs=1e-3)


def test_likelihood_is_the_same_with_joined_counts(spark, monkeypatch):
    words = [f"w{i}" for i in range(4500)] * 8 + [f"rare{i}" for i in range(1000)] * 2
    random.Random(7).shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i * 200 : i * 200 + 200])) for i in range(190)], "doc_id long, text string")
    known = {r.doc_id: r.log_likelihood for r in likelihood.score_documents(docs).collect()}
    monkeypatch.setattr(likelihood, "KNOWN", 5000)
    joined = {r.doc_id: r.log_likelihood for r in likelihood.score_documents(docs).collect()}
    assert joined == pytest.approx(known, rel=0.02)
    # The same sums word by word, each rare one with its part in its group.
    frequent = likelihood.known_words(likelihood.count_words(docs))
    assert len(frequent) == 4500
    numbered = likelihood.number_words(docs, frequent)
    network = likelihood.train(numbered, 4500)
    numbers, around, _ = likelihood.windows(numbered.toArrow().combine_chunks().to_batches()[0])
    logs = network.log_probabilities(numbers, around)
    groups = np.bincount(numbers)
    logs += np.where(numbers >= 4500, np.log(2 / groups[numbers]), 0)
    assert joined == pytest.approx(dict(enumerate(logs.reshape(190, 200).sum(1))), rel=1e-4)


def test_toxicity_on_held_out_texts(spark, no_docs):
    rng = random.Random(4)
    texts = [(i, sentence(rng, 30) + (" grumbus" + rng.choice(["", "ly", "ness"]) if i % 4 == 0 else "") + " " + sentence(rng, 30), int(i % 4 == 0)) for i in range(600)]
    data = spark.createDataFrame([*texts, (None, None, None), (700, "", None)], "doc_id long, text string, toxic int")
    network = toxicity.train(data.drop("toxic"), data.select("doc_id", "toxic").where(~toxicity.held_out()), toxicity.Training(buckets=1 << 14, steps=6000))
    found = toxicity.score_documents(data, network).join(data, "doc_id").where(toxicity.held_out()).where("toxic is not null").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95
    assert toxicity.drop_toxic(data, network).columns == data.columns
    assert toxicity.score_documents(no_docs, network).collect() == []


@pytest.mark.parametrize("labels", [[], [(i, 1) for i in range(20)], [(i, 0) for i in range(20)], [(None, 1), (3, None)]])
def test_without_both_labels_no_document_is_toxic(spark, docs, rows, labels):
    network = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, network).count() == len(rows)
    assert all(0 <= r.score < toxicity.THRESHOLD for r in toxicity.score_documents(docs, network).collect())


def test_training_takes_four_bytes_for_each_word_and_stem():
    words, _ = toxicity.plain_words(["one two three"])
    ids = toxicity.bucket(words, 1 << 17)
    assert ids.shape == (1 + len(toxicity.STEMS), 3) and ids.nbytes == 4 * ids.size and ids.max() < 1 << 17
