"""Licence phrases and licence texts in documents, by diagonal voting.

Every run of three words in a document is hashed and joined to the places where licence templates have
it. A match of document word i with template word j lies on the diagonal i - j. Many matches on one
diagonal mean that the template stands in the document. Words left out or put in shift the rest of a passage
to another diagonal, so matches on all diagonals are merged into one span as long as the gaps between them are
small. A span counts if enough different places of the template follow each other in it in their order.

Only DataFrame functions are used. Templates are a parameter of bounded size and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 3
#: Short phrases that name a licence by themselves. Each must stand word by word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Passages by which licence texts and notices are known even when some words differ.
PASSAGES = {
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction including without limitation the rights to use copy "
    "modify merge publish distribute sublicense and or sell copies of the software",
    "apache-2-notice": "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing software distributed "
    "under the license is distributed on an as is basis",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met redistributions of source code must retain the above copyright notice",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation",
    "cc-notice": "this work is licensed under a creative commons attribution",
}
#: Share of a passage's word runs that must be found.
FOUND_SHARE = 0.6
#: Words that may stand between two matches of one occurrence, besides as many as the passage has runs.
GAP = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_array(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def gram_hashes(words: Column) -> Column:
    """Hashes of all runs of ``GRAM`` words, by the position of their first word."""
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - (GRAM - 1), F.lit(1)))
    return F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k - 1) for k in range(GRAM))))


def template_table(spark: SparkSession, phrases: dict[str, str], passages: dict[str, str]) -> DataFrame:
    """Every word run of the templates with its position, and how many runs make an occurrence."""
    rows = [(label, text, True) for text, label in phrases.items()] + [(label, text, False) for label, text in passages.items()]
    words = spark.createDataFrame(rows, "label string, template string, exact boolean").withColumn("words", word_array(F.col("template")))
    runs = F.size("words") - (GRAM - 1)
    needed = F.when(F.col("exact"), runs).otherwise(F.ceil(runs * FOUND_SHARE)).cast("int")
    return words.select("label", "template", "exact", runs.alias("runs"), needed.alias("needed"), F.posexplode(gram_hashes(F.col("words"))).alias("template_at", "gram"))


def places_in_order(matches: Column, gap: Column) -> Column:
    """The most template places that follow each other in order within one span.

    ``matches``: structs of at (place in the document) and back (negative place in the template). A span ends
    where the next match is more than ``gap`` words away. Of several places that match one word run, one counts.
    """
    none = F.array().cast("array<int>")

    def add(state: Column, match: Column) -> Column:
        # The k-th entry is the smallest place at which k places in order can end.
        ends = F.when(match["at"] - state["at"] <= gap, state["ends"]).otherwise(none)
        lower = F.filter(ends, lambda end: end < -match["back"])
        ends = F.concat(lower, F.array(-match["back"]), F.slice(ends, F.size(lower) + 2, F.size(ends)))
        return F.struct(match["at"].alias("at"), ends.alias("ends"), F.greatest(state["most"], F.size(ends)).alias("most"))

    start = F.struct(F.lit(0).alias("at"), none.alias("ends"), F.lit(0).alias("most"))
    return F.aggregate(F.array_sort(matches), start, add, lambda state: state["most"])


def scan_documents(docs: DataFrame, phrases: dict[str, str] = PHRASES, passages: dict[str, str] = PASSAGES) -> DataFrame:
    """Find licence phrases and passages in every whole text.

    Returns for each row of ``docs``: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start, else null), base_labels, labels (with those of
    passages; both distinct, sorted and joined by commas) and score (the largest share of a template
    found in one place; 1 for a whole phrase). A null text has no words and no labels. Repeated rows
    are scanned one by one.
    """
    row = F.monotonically_increasing_id().alias("row")
    words = docs.select("doc_id", row, word_array(F.coalesce("text", F.lit(""))).alias("words"))
    # A last entry without a hash stands for the document itself, so that texts without a match keep their row.
    grams = words.select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode(F.concat(gram_hashes(F.col("words")), F.array(F.lit(None).cast("long")))).alias("at", "hash"))
    templates = F.broadcast(template_table(docs.sparkSession, phrases, passages))
    hits = grams.join(templates, F.col("hash") == F.col("gram"), "left").where("hash is null or label is not null")
    # Phrases stand word by word, so each has a diagonal of its own; the matches of a passage are merged over all diagonals.
    start = F.when(F.col("exact"), F.col("at") - F.col("template_at")).cast("long")
    match = F.when(~F.col("exact"), F.struct("at", (-F.col("template_at")).alias("back")))
    by_start = hits.withColumn("start", start).groupBy("row", "label", "template", "exact", "runs", "needed", "start").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.count("hash").alias("matches"), F.collect_list(match).alias("passage")
    )
    by_start = by_start.withColumn("votes", F.when(F.col("exact"), F.col("matches")).otherwise(places_in_order(F.col("passage"), F.col("runs") + GAP)))
    spans = by_start.select("*", (F.col("votes") >= F.col("needed")).alias("found")).withColumn("named", F.col("found") & F.col("exact"))
    found = spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").cast("long").alias("n_words"),
        F.count_if("named").alias("n_base"),
        F.min(F.when(F.col("named"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("named"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("named"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("found"), F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("votes") / F.col("runs"))), F.lit(0.0)).alias("score"),
    )
    return found.drop("row")
