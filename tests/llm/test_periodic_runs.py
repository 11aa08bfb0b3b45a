"""Periodic runs against a search that tries every period."""

import hashlib
import random

import numpy as np
import pytest

from starmart.llm import periodic_runs as P
from starmart.llm.jobs import periodic_run_digests


def by_trying(words):
    """Every stretch that some period cannot extend; of equal stretches the smallest period."""
    found = {}
    for q in range(1, len(words) // P.REPEATS + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(P.LEAST_WORDS, P.REPEATS * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def laid_out(sequences):
    codes, ends = [], []
    for i, s in enumerate(sequences):
        codes += [*s, 1000 + i]
        ends.append(len(codes) - 1)
    return np.array(codes, dtype=np.int64), np.array(ends)


def test_random_sequences():
    rng = random.Random(3)
    for _ in range(400):
        sequences = []
        for _ in range(rng.randint(1, 4)):
            letters, n = rng.choice([1, 2, 3, 6]), rng.randint(0, 170)
            s = [rng.randrange(letters) for _ in range(n)]
            if n and rng.random() < 0.7:  # a repeated phrase, sometimes with a fault in it
                start, period = rng.randrange(n), rng.randint(1, n // 4 + 1)
                s = [s[i] if i < start else s[start + (i - start) % period] for i in range(n)]
                if rng.random() < 0.5:
                    s[rng.randrange(n)] = letters
            sequences.append(s)
        codes, ends = laid_out(sequences)
        expected, before = [], 0
        for s in sequences:
            expected += [(before + a, n, q) for a, n, q in by_trying(s)]
            before += len(s) + 1
        assert list(map(tuple, P.find_runs(codes, ends).tolist())) == expected


def test_patterns_longer_than_compared(monkeypatch):
    monkeypatch.setattr(P, "LONGEST_PATTERN", 4)
    rng = random.Random(5)
    s = [rng.randrange(3) for _ in range(40)] * 5 + [7] + [0] * 90 + [rng.randrange(2) for _ in range(200)]
    assert list(map(tuple, P.find_runs(*laid_out([s])).tolist())) == by_trying(s)


@pytest.mark.parametrize("n", [1, 2, 64, 128, 8192])
def test_transform_multiplies_polynomials(n):
    rng = np.random.default_rng(n)
    a, b = rng.integers(0, P.PRIME, (2, 3, n))
    product = P.inverse(P._reduced(P.transform(a.astype(float)) * P.transform(b.astype(float))))
    k = int(rng.integers(n))
    for row in range(3):
        expected = sum(int(a[row, i]) * int(b[row, (k - i) % n]) for i in range(n)) * n % P.PRIME
        assert product[row, k] % P.PRIME == expected


def test_one_word_a_million_times_is_fast():
    assert P.find_runs(*laid_out([[0] * 1_000_000])).tolist() == [[0, 1_000_000, 1]]


def test_texts(documents):
    text = "so it goes on and on and\non  and on and on and on end"
    row = P.periodic_runs(documents([(1, text)])).first()
    assert [tuple(r) for r in row.runs] == [(3, 11, 2)] and tuple(row.strongest) == (3, 11, 2)
    assert row.collapsed == "so it goes on and end"


def test_odd_rows(documents, odd_rows):
    found = P.periodic_runs(documents(odd_rows)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in odd_rows)
    rows = {r.doc_id: r for r in found}
    assert rows[1].runs == [] and rows[1].strongest is None and rows[1].collapsed == rows[3].collapsed == ""
    assert [tuple(r) for r in rows[5].runs] == [(0, 30_000, 1)] and rows[5].collapsed == "word"
    assert P.periodic_runs(documents(odd_rows).limit(0)).collect() == []


def test_digests(documents):
    row = periodic_run_digests(documents([(1, "a b " * 9 + "c")])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 18, 2, 9000)
    assert row.runs_sha256 == sha("0,18,2\n") and row.collapsed_sha256 == sha("a b c")
