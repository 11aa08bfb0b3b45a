"""Tokenizers, token files, licenses, leaks and quality against plain versions."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe, decontaminate, licenses, quality, token_counts, token_files


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_agree_with_the_tokenizers_library(documents, tokenizers, odd_rows, name):
    path = os.path.join(tokenizers, name)
    library = Tokenizer.from_file(path)
    found = bpe.round_trip(documents(odd_rows), path).collect()
    assert len(found) == len(odd_rows)
    for (doc_id, text), row in zip(odd_rows, found):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["doc_id"] == doc_id and row["n_tokens"] == len(ids)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_streamed_merging_equals_merging_the_whole_word():
    random.seed(2)
    for _ in range(150):
        symbols, merges = list("abc"), []
        for _ in range(random.randrange(3, 14)):
            pair = (random.choice(symbols), random.choice(symbols))
            if len(pair[0] + pair[1]) < 9 and pair not in merges:
                merges.append(pair)
                symbols.append(pair[0] + pair[1])
        model = bpe.Merges({}, merges)
        text = "".join(random.choice("abc") for _ in range(200))
        cut = random.randrange(1, 9)
        pieces = [text[i : i + cut] for i in range(0, len(text), cut)]
        assert list(model.stream(pieces)) == model.merge(list(text)), merges


def test_token_files_hold_every_document_in_order(spark, documents, tokenizers, odd_rows, workdir):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_tokens(documents(odd_rows), path, workdir, ids_per_file=500)
    rows = sorted(token_files.read_documents(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i or 0))
    start = 0
    texts = {i: t for i, t in odd_rows}
    for r in rows:
        ids = np.array(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_any_token_of_a_file_can_be_read_alone(workdir):
    random.seed(3)
    ids = np.array([random.choice([random.randrange(200), random.randrange(60_000), random.randrange(2**32)]) for _ in range(2048)], dtype=np.uint32)
    token_files.write_file(f"{workdir}/x.bin", [4, 9], [ids[:100], ids[100:]])
    file = token_files.TokenFile(f"{workdir}/x.bin")
    assert [file[i] for i in range(len(ids))] == ids.tolist()
    assert (file.range(511, 1030) == ids[511:1030]).all()
    with pytest.raises(IndexError):
        file[len(ids)]


def test_token_counts_match_a_search_over_the_whole_text(documents, odd_rows, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    vocabulary = token_counts.zipf_vocabulary(path)
    longest, rare = max(map(len, vocabulary)), min(vocabulary.values()) - 1

    def count(text):
        text = text and "▁" + text.replace(" ", "▁")
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            options = [(best[end - k][0] + vocabulary[text[end - k : end]], best[end - k][1] - 1)
                       for k in range(1, min(end, longest) + 1) if text[end - k : end] in vocabulary]
            if text[end - 1] not in vocabulary:
                size = len(text[end - 1].encode())
                options.append((best[end - 1][0] + size * rare, best[end - 1][1] - size))
            best.append(max(options))
        return -best[-1][1]

    rows = [r for r in odd_rows if r[0] != 5] + [(50, "Counting tokens,  with   gaps. "), (51, "long" * 200), (52, "long" * 201)]
    found = token_counts.token_counts(documents(rows), path).collect()
    assert [r["n_tokens"] for r in found] == [count(t or "") for _, t in rows]


def test_license_names_and_notices(documents, odd_rows):
    rows = [*odd_rows, (20, "MIT-License, mit license; the MIT licensed"), (21, "Licensed under CC BY-NC 4.0."),
            (22, "Sold.\nReleased under the BSD license\nGNU General\nPublic License v3 émit license")]
    found = {r["doc_id"]: r for r in licenses.license_scan(documents(rows)).collect()}
    assert (found[20]["n_base"], found[20]["first_word"], found[20]["last_word"], found[20]["labels"]) == (2, 0, 2, "mit")
    assert (found[21]["n_base"], found[21]["first_word"], found[21]["base_labels"], found[21]["labels"]) == (0, None, "", "cc")
    assert (found[22]["first_word"], found[22]["base_labels"], found[22]["labels"]) == (7, "gpl", "bsd,gpl")
    for i, text in odd_rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert (found[i]["n_words"], found[i]["score"]) == (len(words), 0.0)
    assert licenses.license_scan(documents([])).count() == 0


def test_notices_that_wrap_over_lines(documents):
    rows = [
        (1, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
        (2, "/*\n * Permission is hereby granted,\n * free of charge, to any person\n * obtaining a copy\n * of this software\n */"),
        (3, "Released under the\r\nBSD license"), (4, "Released under the\n\nBSD license"), (5, "# Released under the\n#\n# BSD license"),
        (6, "BSD or not,\nreleased under the\nother license"), (7, "BSD or not, released under the other license"),
    ]
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.license_scan(documents(rows)).collect()}
    assert found == {1: ("bsd", 1.0), 2: ("mit", 1.0), 3: ("bsd", 1.0), 4: ("", 0.0), 5: ("", 0.0), 6: ("bsd", 1.0), 7: ("bsd", 1.0)}


def test_license_names_and_wrapped_blocks_by_plain_search(documents):
    random.seed(8)
    vocabulary = "the MIT License apache General public License, released under bsd é".split()
    texts = ["".join(random.choice(vocabulary) + random.choice([" ", " ", "\n", ", ", ". ", "\n\n"]) for _ in range(25)) for _ in range(150)]
    templates = [("bsd", "released under the bsd license")]
    names = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    found = {r["doc_id"]: r for r in licenses.license_scan(documents(list(enumerate(texts))), templates, 0.8).collect()}
    for i, text in enumerate(texts):
        words = word(text.lower())
        places = [(k, name) for name, phrase in names.items() for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
        blocks = [set(word(b.lower())) for b in re.split(r"[.!?]\s+|\n\n", text)]
        share = max(len(b & set(templates[0][1].split())) / 5 for b in blocks)
        base = sorted({name for _, name in places})
        r = found[i]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(places), ",".join(base))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["labels"] == ",".join(sorted({*base, *(["bsd"] if share >= 0.8 else [])})), text


def test_license_join_finds_every_block_above_the_threshold(documents):
    random.seed(5)
    vocabulary = "a b c d e f g h i j k l".split()
    templates = [(f"t{k}", " ".join(random.sample(vocabulary, random.randrange(3, 9)))) for k in range(6)]
    rows = [(i, "\n\n".join(" ".join(random.choices(vocabulary, k=random.randrange(1, 12))) for _ in range(3))) for i in range(200)]
    for r in licenses.license_scan(documents(rows), templates, 0.7).collect():
        blocks = [set(b.split()) for b in rows[r["doc_id"]][1].split("\n\n")]
        shares = {n: max(len(b & set(t.split())) / len(t.split()) for b in blocks) for n, t in templates}
        assert r["labels"] == ",".join(sorted(n for n, s in shares.items() if s >= 0.7))
        assert r["score"] == pytest.approx(max([s for s in shares.values() if s >= 0.7], default=0.0))


def test_leaks_match_exact_containment(spark, documents, odd_rows):
    random.seed(6)
    words = [f"w{i}" for i in range(3000)]
    items = [(k, " ".join(random.choices(words, k=random.randrange(5, 90)))) for k in range(40)] + [(90, None), (91, "too short")]
    rows = list(odd_rows)
    for i in range(100, 160):
        text = random.choices(words, k=random.choice([3, 80, 4000]))
        for _, item in random.sample(items[:40], random.randrange(3)):
            part = item.split()
            if random.random() < 0.3:
                del part[random.randrange(len(part))]
            at = random.randrange(len(text) + 1)
            text[at:at] = part
        rows.append((i, " ".join(text).upper()))

    def shingles(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    want = {(i, k) for i, t in rows if i and i >= 100 for k, item in items
            if (s := shingles(item)) and len(s & shingles(t)) / len(s) >= 0.8}
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(documents(rows), table).collect()}
    assert found == want and len(want) > 20
    clean = decontaminate.clean(documents(rows), table)
    assert clean.count() == len(rows) - len({i for i, _ in want})
    assert decontaminate.leaks(documents([]), table).count() == 0
    assert decontaminate.leaks(documents(rows), table.limit(0)).count() == 0


def test_leaks_of_short_items_and_of_text_without_spaces(spark, documents):
    items = [(1, "Who wrote Hamlet?"), (2, "42"), (3, "水的沸点是多少度？"), (4, "日本で一番高い山は何ですか"), (5, "เมืองหลวงของไทยคืออะไร"), (6, "?!"), (7, "who wrote hamlet")]
    rows = [(10, "Quiz: who wrote\nHAMLET, and when?"), (11, "Who wrote about Hamlet in 1942"), (12, "It is 42."), (13, "问题：水的沸点是多少度，请回答"),
            (14, "クイズ。日本で一番高い山は何ですか。"), (15, "ถามเมืองหลวงของไทยคืออะไรครับ"), (16, "水很多。日本。ไทย"), (17, None)]
    found = {(r["doc_id"], r["item_id"], r["containment"]) for r in decontaminate.leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(10, 1, 1.0), (10, 7, 1.0), (12, 2, 1.0), (13, 3, 1.0), (14, 4, 1.0), (15, 5, 1.0)}
    kept = decontaminate.clean(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {10, 11, 12, 16, 17}  # short items tell nothing


def test_quality_on_held_out_documents(spark, documents, small, odd_rows):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    ratings = quality.label_grades(spark.read.parquet(f"{small}/labels.parquet"))
    model = quality.fit(docs, ratings.where("doc_id % 3 != 0"), levels=3)
    assert (np.diff(model.thresholds) >= 0).all()
    held_out = quality.graded(docs.join(ratings.where("doc_id % 3 = 0"), "doc_id"), model).collect()
    good = [r["quality"]["accepted"] for r in held_out if r["grade"] == 2]
    junk = [r["quality"]["accepted"] for r in held_out if r["grade"] == 0]
    assert sum(good) >= 0.97 * len(good) and sum(junk) <= 0.2 * len(junk)
    odd = quality.graded(documents(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["quality"]["expected_grade"] <= 2 for r in odd)


def test_without_ratings_every_document_is_accepted(spark, documents):
    model = quality.fit(documents([(1, "a")]), spark.createDataFrame([], "doc_id long, grade int"), levels=3)
    assert quality.accepted(documents([(1, "a"), (2, None)]), model).count() == 2
