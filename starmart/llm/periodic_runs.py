"""Periodic runs of words: stretches that repeat one phrase over and over.

A run is a stretch of words with smallest period q, at least `REPEATS` periods long, that
no neighbouring word extends. Candidates come from block convolution at dyadic scales.
For L = 1, 2, 4, ... the words are cut into blocks of L. A run whose period lies in
[L, 2L) holds two neighbouring blocks that occur again one period later. Each block is
therefore compared with the words that follow it, at all distances of that range at once:
the sum of squared differences of word numbers is a convolution, and it is zero where the
block occurs without a mismatch. Distances found for two neighbouring blocks seed a run,
which is then extended word by word.

The convolutions are number-theoretic transforms, so sums are exact integers modulo a
prime: an occurrence always gives zero. A sum that is a multiple of the prime by chance
seeds a run that the extension turns down. Transforms are done as small matrix products,
whose intermediate sums stay below 2**53 and so are exact in floating point.

Blocks inside a longer run that is known already are left out, since every distance they
would give is a multiple of its period. What remains is proportional to the text at each
scale, also for a text that repeats one word a million times.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import portions

REPEATS = 4
LEAST_WORDS = 6

PRIME = 7 * 2**20 + 1  # has roots of unity of every order up to 2**20
GENERATOR = 3
RADIX = 64  # RADIX * PRIME**2 < 2**53
# Longer blocks are compared by their first words only; extension checks the rest.
LONGEST_PATTERN = 2**15
# Numbers transformed at once, so that they fit a processor's cache.
PORTION = 2**16


def _reduced(x: np.ndarray) -> np.ndarray:
    """Values modulo the prime, in place. Rounding may leave the prime itself for zero."""
    x -= np.floor(x * (1 / PRIME)) * PRIME
    return x


@functools.cache
def _powers(size: int, rows: int, columns: int, sign: int) -> np.ndarray:
    """A root of unity of order `size` to the power row times column."""
    root = pow(GENERATOR, sign * (PRIME - 1) // size, PRIME)
    table = np.array([pow(root, k, PRIME) for k in range(size)], dtype=np.float64)
    return table[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(x: np.ndarray) -> np.ndarray:
    """The transform of every row; its values come in an order that only `inverse` undoes."""
    rows, n = x.shape
    if n <= RADIX:
        return _reduced(x @ _powers(n, n, n, 1))
    x = _reduced(_powers(RADIX, RADIX, RADIX, 1) @ x.reshape(rows, RADIX, n // RADIX))
    x = _reduced(x * _powers(n, RADIX, n // RADIX, 1))
    return transform(x.reshape(rows * RADIX, n // RADIX)).reshape(rows, n)


def inverse(x: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given, times their length."""
    rows, n = x.shape
    if n <= RADIX:
        return _reduced(x @ _powers(n, n, n, -1))
    x = inverse(x.reshape(rows * RADIX, n // RADIX)).reshape(rows, RADIX, n // RADIX)
    x = _reduced(x * _powers(n, RADIX, n // RADIX, -1))
    return _reduced(_powers(RADIX, RADIX, RADIX, -1) @ x).reshape(rows, n)


def occurrences(codes: np.ndarray, squares: np.ndarray, blocks: np.ndarray, scale: int) -> np.ndarray:
    """For each block and each distance from `scale` to 2 * scale - 1: does it occur there?

    `squares` holds the running sums of squared codes. Codes must go on for three scales
    after the last block.
    """
    width = min(scale, LONGEST_PATTERN)
    size = 2 * width
    found = np.empty((len(blocks), scale), dtype=bool)
    patterns, windows = sliding_window_view(codes, width), sliding_window_view(codes, size)
    sums = sliding_window_view(squares[width:] - squares[:-width], width)
    share = float(pow(size, -1, PRIME) * -2 % PRIME)
    for first in range(0, len(blocks), max(1, PORTION // size)):
        at = blocks[first : first + max(1, PORTION // size)]
        pattern = np.zeros((len(at), size))
        pattern[:, 0] = codes[at]
        pattern[:, width + 1 :] = patterns[at][:, :0:-1]
        pattern = _reduced(transform(pattern) * share)
        own = sums[at, 0][:, None]
        for far in range(0, scale, width):
            product = inverse(_reduced(transform(windows[at + scale + far]) * pattern))
            product[:, :width] += own + sums[at + scale + far]
            rest = _reduced(product[:, :width])
            found[first : first + len(at), far : far + width] = (rest == 0) | (rest == PRIME)
    return found


def _equal_from(codes: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words from places a and b on are equal, going by `step` (1 or -1)."""
    done, size = 0, 64
    while done < most:
        size = min(size, most - done)
        i, j = a + step * done, b + step * done
        if step > 0:
            differs = codes[i : i + size] != codes[j : j + size]
        else:
            differs = (codes[i - size + 1 : i + 1] != codes[j - size + 1 : j + 1])[::-1]
        if differs.any():
            return done + int(differs.argmax())
        done, size = done + size, size * 2
    return done


def find_runs(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs of several sequences, as rows of start, length and period, in that order.

    The sequences' word numbers lie end to end in `codes`, each followed by a number found
    nowhere else; `ends` are the places of those.
    """
    lengths = np.diff(ends, prepend=-1) - 1
    longest = int(lengths.max(initial=0))
    known: dict[tuple[int, int], int] = {}  # start and stop: period
    padded = np.concatenate([codes, np.full(longest + 4, codes.max(initial=0) + 1)])
    numbers = (padded % PRIME).astype(np.float64)
    squares = np.concatenate([[0.0], np.cumsum(_reduced(numbers * numbers))])
    scale = 1
    while REPEATS * scale <= longest:
        blocks = np.arange(0, len(codes), scale)
        owner = np.searchsorted(ends, blocks)
        inside = (lengths[owner] >= REPEATS * scale) & (blocks + 2 * scale <= ends[owner])
        if known:
            spans = np.array(list(known))
            first, last = -(-spans[:, 0] // scale), (spans[:, 1] - 3 * scale) // scale
            covers = last >= first
            marks = np.bincount(first[covers], minlength=len(blocks) + 1)
            marks -= np.bincount(last[covers] + 1, minlength=len(blocks) + 1)
            inside &= np.cumsum(marks)[: len(blocks)] == 0
        blocks = blocks[inside]
        found = occurrences(numbers, squares, blocks, scale)
        found = found[:-1] & found[1:] & (np.diff(blocks) == scale)[:, None]
        distance, row = np.nonzero(found.T)
        # Neighbouring blocks with one distance lie in one run.
        opens = np.flatnonzero((np.diff(distance, prepend=-1) != 0) | (np.diff(blocks[row], prepend=-scale) != scale))
        chained = np.diff(opens, append=len(row)) + 1
        distance, at = distance[opens] + scale, blocks[row[opens]]
        enough = chained >= ((REPEATS - 1) * distance - scale + 1) // scale
        for i, q in zip(at[enough].tolist(), distance[enough].tolist()):
            owner = int(np.searchsorted(ends, i))
            begin, end = int(ends[owner] - lengths[owner]), int(ends[owner])
            start = i - _equal_from(codes, i - 1, i - 1 + q, i - begin, -1)
            stop = i + _equal_from(codes, i, i + q, end - q - i, 1) + q
            if stop - start >= max(LEAST_WORDS, REPEATS * q):
                known.setdefault((start, stop), q)  # a smaller period was found earlier
        scale *= 2
    runs = np.array([(a, b - a, q) for (a, b), q in known.items()], dtype=np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of n words stay when each run keeps only its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change)[:n] == 0


RUN = "struct<start: long, length: long, period: long>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _of_texts(texts: list[str]) -> tuple[list[list[tuple]], list[tuple | None], pa.Array]:
    """Every text's runs, its strongest run, and the text without repeats."""
    pieces = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    words = pieces.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    stops = np.concatenate([[0], np.cumsum(real)])[pieces.offsets.to_numpy()]
    words = words.filter(pa.array(real))
    coded = words.dictionary_encode()
    counts = np.diff(stops)
    codes = np.insert(coded.indices.to_numpy().astype(np.int64), stops[1:], len(coded.dictionary) + np.arange(len(texts)))
    ends = np.cumsum(counts + 1) - 1
    rows = find_runs(codes, ends)
    owner = np.searchsorted(ends, rows[:, 0])
    rows[:, 0] -= (ends - counts)[owner]
    runs: list[list[tuple]] = [[] for _ in texts]
    for i, run in zip(owner.tolist(), rows.tolist()):
        runs[i].append(tuple(run))
    strongest = [max(r, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None) for r in runs]
    kept = np.ones(len(words), dtype=bool)
    for i, found in enumerate(runs):
        if found:
            kept[stops[i] : stops[i + 1]] = _without_repeats(int(counts[i]), found)
    left = np.concatenate([[0], np.cumsum(kept)])[stops]
    lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    return runs, strongest, pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text of `docs` (doc_id, text), and the text without them.

    Returns doc_id, `runs` (start, length and period in words, by start and then
    period), `strongest` (the run with most periods; ties: the first, then the shorter
    period; null without runs) and `collapsed`: the words that are left when each run keeps
    only its first period, joined by spaces. Words are separated by ASCII white space.

    Null, empty and blank texts have no words and no runs. Repeated rows are each returned,
    null ids too; an empty table gives none. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in portions(batch["text"]):
                runs, strongest, collapsed = _of_texts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array([[dict(zip(_RUN.names, r)) for r in x] for x in runs], pa.list_(_RUN)),
                     pa.array([x and dict(zip(_RUN.names, x)) for x in strongest], _RUN), collapsed.cast(pa.string())],
                    names=["doc_id", "runs", "strongest", "collapsed"],
                )

    slim = docs.select(F.col("doc_id").cast("long"), "text")
    return slim.mapInArrow(run, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")
