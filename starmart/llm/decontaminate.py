"""Benchmark items leaked into documents, by size-partitioned MinHash containment search.

A test item is short and a document may be very long, so their Jaccard similarity says
little. Test items are therefore partitioned by size, and documents are cut into windows
of about twice the size of each partition's items. An item that a document contains lies
inside one window, where its Jaccard similarity is at least 0.19 at a containment of 0.8.
A window is a candidate for an item when any of 64 MinHash values agree; the chance to
miss is then below 0.81 ** 64, about one in a million. Window values combine from the
minima of short segments, so every size partition shares one pass over the text.

Candidates are confirmed by exact shingle containment: the share of the item's distinct
word shingles that stand in the document. An item shorter than a shingle is looked up
whole. In scripts that put no spaces between words every character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# A text that holds an item of at least this many words is taken to hold a leak.
TELLING_WORDS = 8
CONTAINMENT = 0.8
# Items sent to the tasks at once. A larger test set is searched in several passes.
ITEMS_PER_PASS = 20_000
# Words hashed together; bounds a task's memory whatever the documents' lengths.
WORDS_PER_BLOCK = 100_000

FUNCTIONS = 64
SMALLEST_SEGMENT = 4
_FILTER_BITS = 22
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)
_FUNCTION_TAG = np.arange(FUNCTIONS, dtype=np.uint64) << np.uint64(58)
_TO_SPACES = bytes(ord(" ") if not chr(b).isalnum() and b < 128 else b for b in range(256))
# Thai, Lao, Tibetan, Burmese, Khmer, Tai, Japanese and Chinese characters, and punctuation among the last.
_UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3040-\u312f\u31a0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua9e0-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")


def words_of(text: str) -> list[bytes]:
    """Lower-case words; ASCII punctuation and white space separate them.

    Characters of scripts without spaces are words of their own.
    """
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_MARKS.sub(" ", text))
    return text.lower().encode("utf-8", "replace").translate(_TO_SPACES).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashed: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per run of `width` words (width - 1 fewer than there are words)."""
    n = max(0, len(hashed) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashed[k : k + n]
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of consecutive segments, one row for each hash function."""
    return np.stack([np.minimum.reduceat(hashes * m, starts) for m in _MULTIPLIERS])


def _keys(values: np.ndarray) -> np.ndarray:
    """MinHash values marked with the number of their hash function."""
    return (values >> np.uint64(6)) | _FUNCTION_TAG[:, None]


class ItemIndex:
    """MinHash values of test items by size partition, and their exact shingles."""

    def __init__(self, items: list[tuple[int, str]], width: int, containment: float):
        self.width, self.containment = width, containment
        self.ids: list[int] = []
        self.shingles: list[set[bytes]] = []
        self.hashes: list[np.ndarray] = []
        # Items shorter than a shingle: by number of words, their text and ids.
        self.short: dict[int, dict[bytes, list[int]]] = {}
        by_segment: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item_id, text in items:
            words = words_of(text or "")
            if len(words) < width:
                if words:
                    self.short.setdefault(len(words), {}).setdefault(b" ".join(words), []).append(item_id)
                continue
            hashes = np.unique(shingle_hashes(word_hashes(words), width))
            segment = SMALLEST_SEGMENT
            while segment < len(words) - width + 1:
                segment *= 2
            keys = _keys(minima(hashes, np.array([0])))[:, 0]
            by_segment.setdefault(segment, []).append((keys, len(self.ids)))
            self.ids.append(item_id)
            self.hashes.append(hashes)
            self.shingles.append({b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)})
        self.short_hashes = {
            n: np.array([shingle_hashes(word_hashes(t.split()), n)[0] for t in texts]) for n, texts in self.short.items()
        }
        self.partitions = []
        for segment, entries in sorted(by_segment.items()):
            keys = np.concatenate([k for k, _ in entries])
            owner = np.repeat([n for _, n in entries], FUNCTIONS)
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[keys & np.uint64((1 << _FILTER_BITS) - 1)] = True
            self.partitions.append((segment, keys[order], owner[order], seen))

    def candidates(self, hashes: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs with a common MinHash value in some window.

        `hashes` are the shingles of several documents, one after the other, and `owner`
        is the document of each.
        """
        found: set[tuple[int, int]] = set()
        if len(hashes) == 0 or not self.partitions:
            return found
        segment = self.partitions[0][0]
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        starts = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
        starts = np.flatnonzero(starts % segment == 0)
        values = minima(hashes, starts)
        for size, keys, items, seen in self.partitions:
            while segment < size:  # join neighbouring segments
                pairs = np.arange(0, len(starts), 2)
                values, starts, segment = np.minimum.reduceat(values, pairs, axis=1), starts[pairs], segment * 2
            window = values.copy()
            window[:, :-1] = np.minimum(values[:, :-1], values[:, 1:])
            window = _keys(window)
            _, at = hit = np.nonzero(seen[window & np.uint64((1 << _FILTER_BITS) - 1)])
            wanted = window[hit]
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            ends = np.append(starts[2:], [len(hashes)] * 2)
            spans = {(int(w), int(items[k])) for w, a, b in zip(at, low, high) if b > a for k in range(a, b)}
            for w, item in spans:
                for doc in range(int(owner[starts[w]]), int(owner[ends[w] - 1]) + 1):
                    found.add((doc, item))
        return found

    def confirm(self, words: list[bytes], hashes: np.ndarray, item: int) -> float:
        """Exact share of the item's distinct shingles that stand in the document."""
        places = np.flatnonzero(np.isin(hashes, self.hashes[item])).tolist()
        there = {b" ".join(words[i : i + self.width]) for i in places} & self.shingles[item]
        return len(there) / len(self.shingles[item])

    def short_items(self, words: list[bytes], hashed: np.ndarray) -> Iterator[int]:
        """Ids of the items shorter than a shingle that stand in the document."""
        for n, texts in self.short.items():
            runs = shingle_hashes(hashed, n)
            places = np.flatnonzero(np.isin(runs, self.short_hashes[n]))
            for text in {b" ".join(words[i : i + n]) for i in places.tolist()} & texts.keys():
                yield from texts[text]

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, float]]:
        """(position of the text, item_id, containment) of every leak in the texts."""
        words = [words_of(t or "") for t in texts]
        hashed = [word_hashes(w) for w in words]
        for doc, (w, h) in enumerate(zip(words, hashed)):
            for item_id in self.short_items(w, h):
                yield doc, item_id, 1.0
        hashes = [shingle_hashes(h, self.width) for h in hashed]
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        for doc, item in sorted(self.candidates(np.concatenate(hashes), owner)):
            share = self.confirm(words[doc], hashes[doc], item)
            if share >= self.containment:
                yield doc, self.ids[item], share


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts with a bounded total length; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > WORDS_PER_BLOCK * 6:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, texts[start:]


def item_passes(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in lists of at most `ITEMS_PER_PASS`, cut by hash."""
    known = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    passes = max(1, -(-known.count() // (ITEMS_PER_PASS // 2)))
    for k in range(passes):
        part = known if passes == 1 else known.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        yield [(r["item_id"], r["text"]) for r in part.collect()]


def leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """(doc_id, item_id, containment) for every test item that a document contains.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored.
    Null texts hold nothing, and items without words are in no document. An item with fewer
    words than a shingle must stand in the document whole. Repeated documents or items give repeated rows; an
    empty table of either kind gives none.
    """
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    out = "doc_id long, item_id long, containment double"
    result = None
    for block in item_passes(items):
        def run(batches: Iterator[pa.RecordBatch], block: list[tuple[int, str]] = block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, shingle_words, containment)
            for batch in batches:
                ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
                rows = [
                    (ids[start + at], item, share)
                    for start, part in _blocks(texts)
                    for at, item, share in index.search(part)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.float64())],
                    names=["doc_id", "item_id", "containment"],
                )

        found = slim.mapInArrow(run, out)
        result = found if result is None else result.unionByName(found)
    return result


def clean(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    least_words: int = TELLING_WORDS,
) -> DataFrame:
    """The rows of `docs` (all columns) that contain no test item of `least_words` or more.

    Shorter items, such as "Yes" or "42", stand in many texts that do not come from a
    test; `leaks` lists them. Null texts hold nothing and stay; repeated rows are judged
    alike; without documents there are none to return, and without items all stay.
    """
    kept = docs
    for block in item_passes(items):
        block = [(item_id, text) for item_id, text in block if len(words_of(text)) >= least_words]
        kept = kept.where(~_leaking(block, shingle_words, containment)("text"))
    return kept


def _leaking(block: list[tuple[int, str]], shingle_words: int, containment: float):
    """A column function: does the text contain any item of the block?"""

    @F.pandas_udf("boolean")
    def leaking(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(block, shingle_words, containment)
        for texts in batches:
            flags = np.zeros(len(texts), bool)
            for start, part in _blocks(texts.tolist()):
                flags[[start + at for at, _, _ in index.search(part)]] = True
            yield pd.Series(flags)

    return leaking
