"""License notices in documents, by an exact set-similarity join with license templates.

A document's text blocks and the templates are sets of words. A block matches a template
when it holds at least `containment` of the template's words. Blocks are the sentences of
each paragraph; as notices wrap, a line break inside a paragraph counts as a space.
The join is exact and looks at few blocks:

* words are ordered by how many documents hold them, rarest first;
* prefix filter: a block that holds `o` of a template's n words holds at least one of the
  template's n - o + 1 rarest words, so only blocks with such a word are considered;
* length filter: the block has at least `o` words of the templates' vocabulary;
* positional filter: after the first common word, both sides have enough words left.

Besides, the plain names of the MIT, Apache and GNU licenses are counted wherever their
words stand next to each other. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

CONTAINMENT = 0.9

# Names whose words, standing next to each other, identify a license.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Notices by which texts and programs state their license.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("bsd", "released under the bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc", "licensed under cc by"),
    ("cc", "licensed under a creative commons attribution license"),
    ("cc0", "dedicated to the public domain under cc0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("proprietary", "all rights reserved no part may be reproduced without permission"),
]

# Letters and digits of ASCII and everything beyond ASCII make words; the rest separates.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_GAP = r"[\x00-/:-@\[-`{-\x7F]"
# A line without words, such as an empty one of a comment, ends a paragraph.
_SENTENCE_END = rf"[.!?]\s+|\n{_GAP}*\n"


def _phrase(words: str) -> str:
    return rf"(?i)(?<!{_WORD})" + f"{_GAP}+".join(words.split()) + rf"(?!{_WORD})"


def _words(text: Column) -> Column:
    """Lower-case words of a text; the first and last entry may be empty."""
    return F.split(F.lower(text), f"{_GAP}+")


def _n_words(words: Column) -> Column:
    size = F.size(words)
    last_empty = (size > 1) & (F.element_at(words, -1) == "")
    return (size - (words[0] == "").cast("int") - last_empty.cast("int")).cast("long")


def _names(text: Column) -> dict[str, Column]:
    """Counts and word positions of the plain license names."""
    named = text.rlike("(?i)license")
    count = {k: F.when(named, F.regexp_count(text, F.lit(_phrase(p)))).otherwise(0) for k, p in PHRASES.items()}
    n_base = sum(count.values(), F.lit(0)).cast("long")
    any_name = "(?:" + "|".join(_phrase(p).removeprefix("(?i)") for p in PHRASES.values()) + ")"

    def words_before(greedy: str) -> Column:
        before = F.regexp_extract(text, f"(?is)^(.*{greedy}){any_name}", 1)
        return F.when(n_base > 0, F.regexp_count(before, F.lit(f"{_WORD}+"))).cast("long")

    return {
        "n_base": n_base, "first_word": words_before("?"), "last_word": words_before(""),
        "base": F.filter(F.array(*[F.when(c > 0, F.lit(k)) for k, c in count.items()]), lambda x: x.isNotNull()),
    }


def _array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many documents hold each word of the vocabulary; the result has its size."""
    held = F.array_intersect(_words(F.col("text")), _array(vocabulary))
    rows = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in rows}


def license_scan(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License findings for every row of `docs` (doc_id, text).

    Returns doc_id, n_words, n_base (places where a license name stands), first_word and
    last_word (word positions of the first and last of them, else null), base_labels,
    labels (with those of matching templates; both sorted and comma-joined, empty when
    there are none) and score (largest share of a template that a block holds; 1 for a
    plain name, 0 for no finding). Null texts count as empty. Repeated rows are each
    returned; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    frequency = document_frequency(docs, vocabulary)
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency[w], w)))}
    sets = [sorted(set(t.split()), key=rank.__getitem__) for _, t in templates]
    needed = [math.ceil(containment * len(s) - 1e-9) for s in sets]
    prefixes = [
        (word, at, len(s), o, label, s)
        for s, o, (label, _) in zip(sets, needed, templates)
        for at, word in enumerate(s[: len(s) - o + 1])
    ]
    rare = _array(sorted({p[0] for p in prefixes}))
    order = F.create_map(*[F.lit(x) for w in vocabulary for x in (w, rank[w])])

    text = F.coalesce(F.col("text"), F.lit(""))
    known = _array(vocabulary)

    # Blocks with a rare word, reduced to the vocabulary and ordered, rarest word first.
    blocks = F.transform(
        F.filter(F.transform(F.split(text, _SENTENCE_END), _words), lambda b: F.arrays_overlap(b, rare)),
        lambda b: F.transform(
            F.array_sort(F.transform(F.array_intersect(b, known), lambda w: F.struct(order[w].alias("rank"), w.alias("word")))),
            lambda p: p["word"],
        ),
    )
    scanned = materialize(
        docs.select("doc_id", text.alias("text"), _words(text).alias("words"))
        .select(
            "doc_id", F.xxhash64("text").alias("content"), _n_words(F.col("words")).alias("n_words"),
            *[c.alias(k) for k, c in _names(F.col("text")).items()],
            F.when(F.arrays_overlap("words", rare), blocks).alias("blocks"),
        )
    )
    index = F.broadcast(spark.createDataFrame(
        prefixes, "word string, at int, size int, needed int, label string, template array<string>"
    ))
    least = min(needed)
    held = F.size(F.array_intersect("block", "template"))
    left = F.least(F.col("size") - F.col("at"), F.size("block") - F.col("pos"))
    matches = (
        scanned.where("blocks IS NOT NULL")
        .select("doc_id", "content", F.explode("blocks").alias("block"))
        .where(F.size("block") >= least)
        .select("*", F.posexplode(F.slice("block", F.lit(1), F.size("block") - least + 1)).alias("pos", "word"))
        .join(index, "word")
        .where((F.size("block") >= F.col("needed")) & (left >= F.col("needed")) & (held >= F.col("needed")))
        .groupBy("doc_id", "content")
        .agg(F.collect_set("label").alias("found"), F.max(held / F.col("size")).alias("share"))
        .select(F.col("doc_id").alias("id"), F.col("content").alias("same"), "found", "share")
    )
    joined = scanned.join(matches, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("same")), "left")
    labels = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
