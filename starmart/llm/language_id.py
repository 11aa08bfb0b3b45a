"""The language of texts by error-correcting output codes.

Every language has a codeword, and one binary classifier predicts each bit: it tells one
set of languages from the others by the letter n-grams of a text's words. Classifiers are
log-odds of hashed n-grams, learnt from counts in labelled texts. Any two codewords differ
in several bits, so a few wrong bits do not change the result.

Decoding is loss-weighted. A codeword's distance is the sum of the logistic losses of its
bits, each weighted by how well that bit's classifier separates the language in the
labelled texts. The nearest codeword wins; a text is ambiguous if the next one is almost
as near.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import Words, portions

# Labelled texts to learn from, for each language; a hash of doc_id chooses them.
MOST_TEXTS = 2_000
BUCKETS = 1 << 16
LONGEST_GRAM = 4
# N-grams of all labelled texts count as seen this often in addition.
SMOOTHING = 0.5
# Every way to divide this many languages in two is a bit; more languages take a choice.
MOST_DIVIDED = 6
# A text is ambiguous when the winner's share of the evidence is below this.
CLEAR = 0.75
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of bits (1 or -1) for each language; no column is constant or repeated."""
    if languages <= MOST_DIVIDED:
        columns = np.arange(1, 2 ** max(0, languages - 1))
        return 1 - 2 * ((columns[None, :] >> np.arange(languages)[:, None]) & 1)
    random = np.random.default_rng(0)
    length = 8 * math.ceil(math.log2(languages))
    best, distance = None, -1
    for _ in range(200):
        halves = np.argsort(random.random((length, languages)), axis=1) < languages // 2
        code = np.where(halves.T, 1, -1)
        apart = (length - code @ code.T) // 2
        least = int(apart[~np.eye(languages, dtype=bool)].min())
        if least > distance:
            best, distance = code, least
    return best


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))), np.uint32, 0x110000)


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all letter n-grams of the words, and the word that each comes from.

    Anything but a letter ends a word; the ends count as a character.
    """
    joined = "\n" + "\n".join(words) + "\n"
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")]
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)
    owner = np.append(owner, len(words) - 1)
    inside = letters > 0
    code, valid = np.zeros(len(letters) + 1, np.uint32), np.ones(len(letters) + 1, bool)
    buckets, owners = [], []
    for n in range(1, LONGEST_GRAM + 1):
        m = len(letters) - n + 1
        if m <= 0:
            break
        code = code[:m] * np.uint32(0x9E3779B1) + letters[n - 1 :]
        if n > 2:  # no end of a word in the middle
            valid = valid[:m] & inside[n - 2 : n - 2 + m]
        here = valid[:m] & (inside[:m] | inside[n - 1 :])
        mixed = (code[here] ^ (code[here] >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        buckets.append(mixed >> np.uint32(33 - BUCKETS.bit_length()))
        owners.append(owner[:m][here])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass(frozen=True)
class LanguageModel:
    """`code` and `trust` have a row for each language, `weights` one for each bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def evidence(self, texts: list[str]) -> np.ndarray:
        """One row a text: the classifiers' log-odds for each bit, per root of the n-grams."""
        table = Words(texts)
        buckets, owner = grams(table.distinct)
        n = len(table.distinct)
        columns = [np.bincount(owner, w[buckets], n) for w in self.weights.T] + [np.bincount(owner, minlength=n)]
        words = np.stack(columns, axis=1)[table.places]
        sums = np.concatenate([np.zeros((1, len(columns))), np.cumsum(words, axis=0)])
        sums = sums[table.bounds[1:]] - sums[table.bounds[:-1]]
        return sums[:, :-1] / np.sqrt(np.maximum(1, sums[:, -1:]))

    def decoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's nearest codeword, and its share of the evidence."""
        agreement = self.evidence(texts)[:, None, :] * self.code[None, :, :]
        distance = (np.logaddexp(0, -agreement) * self.trust[None, :, :]).sum(axis=2)
        near = np.exp(distance.min(axis=1, keepdims=True) - distance)
        return distance.argmin(axis=1), near.max(axis=1) / near.sum(axis=1)


def from_counts(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """The model of n-gram counts, which have a row for each language."""
    code = codewords(len(languages))
    share = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
    # Both sides of a bit weigh their languages alike, however many texts each has.
    ones, others = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log((share.T @ ones) / ones.sum(axis=0)) - np.log((share.T @ others) / others.sum(axis=0))
    # How far each bit's classifier moves the language's own n-grams to the right side.
    trust = np.maximum(share @ weights * code, 1e-6)
    return LanguageModel(languages, code, weights, trust / trust.sum(axis=1, keepdims=True))


def fit(docs: DataFrame, most_texts: int = MOST_TEXTS) -> LanguageModel:
    """Learns from `docs` (doc_id, text, lang); rows without a doc_id or lang are ignored.

    About `most_texts` texts of each language are used, or all if there are fewer. A hash
    of doc_id chooses them, so every run learns from the same ones.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    number = {language: i for i, language in enumerate(languages)}
    shares = F.lit(0.0)
    for language, n in sizes.items():
        shares = F.when(F.col("lang") == language, min(1.0, most_texts / n)).otherwise(shares)
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            names = batch["lang"].to_pylist()
            for start, texts in portions(batch["text"]):
                table = Words(texts)
                buckets, owner = grams(table.distinct)
                of_text = np.array([number[n] for n in names[start : start + len(texts)]])
                of_word = np.repeat(of_text, np.diff(table.bounds))
                for language in np.unique(of_text):
                    times = np.bincount(table.places[of_word == language], minlength=len(table.distinct))
                    counts[language] += np.bincount(buckets, times[owner], BUCKETS).astype(np.int64)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], names=["language", "bucket", "n"]
        )

    found = (
        labelled.where(spread < shares).select("lang", "text")
        .mapInArrow(run, "language long, bucket long, n long")
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), BUCKETS))
    counts[found["language"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    return from_counts(languages, counts)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) of every row of `docs` (doc_id, text).

    `score` is the winner's share of the evidence, from 0 to 1. Null texts and texts
    without a letter are `und`, as is every text when nothing was learnt; their score is 0.
    Repeated rows and null ids are each returned; other columns are ignored.
    """
    languages = np.array([*model.languages, UNKNOWN], dtype=object)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in portions(batch["text"]):
                known = batch["lettered"].slice(start, len(texts)).to_numpy(zero_copy_only=False) & (len(languages) > 1)
                best, score = shipped.value.decoded(texts) if known.any() else (np.zeros(len(texts), int), np.zeros(len(texts)))
                best, score = np.where(known, best, -1), np.where(known, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array(languages[best], pa.string()), pa.array(score), pa.array(known & (score < CLEAR))],
                    names=["doc_id", "lang_pred", "score", "ambiguous"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )
