"""Overlapping tokens of two tokenizers, against a search over all byte ranges."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import token_alignment as TA
from starmart.llm.bpe import byte_symbols


@pytest.fixture(scope="module")
def files(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")


def spans(pieces):
    ends = np.cumsum([len(p) for p in pieces])
    return list(zip([0, *ends[:-1].tolist()], ends.tolist()))


def by_ranges(texts, files):
    """Per text: sizes, groups as text, and all links; with whole texts encoded by the libraries."""
    a_lib, b_lib = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_lib.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_symbols())}
    found = []
    for text in texts:
        a = a_lib.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_lib.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_lib.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_lib.id_to_piece(i)[3:-1], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append((0, 0, 0, "", []))
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        groups, last = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            sides = [",".join(str(i) for i, (_, e) in zip(ids, s) if last < e <= end) for ids, s in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(sides))
            last = end
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (u, v) in zip(b, b_spans) if s < v and u < e]
        found.append((len(a), len(b), len(groups), ";".join(groups), links))
    return found


TEXTS = [
    "the cat sat on the mat", "The unbelievable étude of a straßenbahn.", "the cat  sat \n\n  on", " ", "\n", "", None,
    "▁marked", "<|endoftext|> <s> <0x41> \x85 x\x1c y", "Ᲊ 北京 \U0001f600!", "a" * 700, "the cat", "the cat",
]


@pytest.mark.parametrize("most_frequent", [1 << 20, 12, 0])
def test_against_ranges(documents, files, most_frequent):
    rows = TA.encoded(documents(list(enumerate(TEXTS))), *files)
    groups = {r.row: r for r in TA.alignment(rows, *files).collect()}
    counts = {r.row: r for r in TA.link_counts(rows, *files, most_frequent).collect()}
    expected = by_ranges(TEXTS, files)
    total = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    assert len(groups) == len(counts) == len(TEXTS)
    for row, found in groups.items():
        n_a, n_b, n_groups, text, links = expected[found.doc_id]
        assert (found.n_a, found.n_b, found.n_groups, found.groups, found.n_links) == (n_a, n_b, n_groups, text, len(links))
        assert counts[row].n_best == sum(total[x] == best[x[1]] for x in links)
        assert counts[row].count_sum == sum(total[x] for x in links)


def test_merge_path_equals_sorting():
    rng = np.random.default_rng(0)
    for size in (1, 5, 300, 3000):
        end = size * 3
        a, b = (np.append(np.sort(rng.choice(end, size, replace=False)), end) for _ in range(2))
        at_a, at_b, closes = TA.merge_path(a, b)
        order = sorted([(v, 0, i) for i, v in enumerate(a.tolist())] + [(v, 1, i) for i, v in enumerate(b.tolist())])
        assert [at_b[k] if side else at_a[k] for k, (_, side, _) in enumerate(order)] == [i for *_, i in order]
        assert int(closes.sum()) == len(set(a.tolist()) & set(b.tolist()))


def test_odd_rows(documents, files, odd_rows):
    rows = TA.encoded(documents(odd_rows), *files)
    assert TA.alignment(rows, *files).count() == TA.link_counts(rows, *files).count() == len(odd_rows)
    none = TA.encoded(documents(odd_rows).limit(0), *files)
    assert TA.alignment(none, *files).collect() == TA.link_counts(none, *files).collect() == []
