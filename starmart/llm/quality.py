"""Document quality by ordinal regression on graded ratings.

The model is a cumulative-link regression: one weight for each hashed text feature, shared
by all grades, and an ordered threshold for each step between grades. A document's chance
to have at least grade k is the logistic function of its score less threshold k; the
chances add up to its expected grade.

Features are a document's words, their beginnings (which inflected forms share), their
shapes (capitals, marks and signs around letters) and words repeated at once. Counts are
divided by the square root of the document's length. Because features belong to single
words, a document's score is a sum of remembered word scores.
"""

from __future__ import annotations

import math
import operator
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.memo import Remembered

DIMENSIONS = 1 << 18
# Rated documents the model is fitted on at most, chosen by a hash of their id.
MAX_RATED = 16_000
BATCH, STEPS, RATE, SHRINKAGE = 250, 1600, 0.5, 1e-5
# A document is accepted when its chance to have the top grade is at least this.
ACCEPT = 0.5

REMEMBERED_WORDS = 100_000
REPEATED = 0  # the feature that counts words equal to the word before
_LETTERS = re.compile(r"[^\W_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of one word as it stands between white space."""
    core = "".join(_LETTERS.findall(word))
    low, shape = core.lower(), _LETTERS.sub("a", word) + ("A" if len(core) > 1 and core.isupper() else "")
    return [zlib.crc32(f.encode("utf-8", "replace")) % DIMENSIONS for f in ("w" + low, "5" + low[:5], "4" + low[:4], "s" + shape)]


def repeats(words: list[str]) -> int:
    return 3 * sum(map(operator.eq, words, words[1:]))


@dataclass
class GradeModel:
    """Feature weights and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scorer(self):
        """A function that gives a text's score; it remembers words."""
        weights = self.weights
        word = Remembered(lambda w: float(weights[word_features(w)].sum()), REMEMBERED_WORDS)

        def score(text: str | None) -> float:
            words = (text or "").split()
            total = sum(map(word.__getitem__, words)) + repeats(words) * float(weights[REPEATED])
            return total / math.sqrt(max(1, len(words)))

        return score

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The chances to have at least grade 1, 2, ...: one row a score."""
        return _logistic(np.asarray(scores)[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_rows(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int) -> GradeModel:
    """Fits the model to (feature numbers, values) rows by adaptive gradient steps."""
    weights, thresholds = np.zeros(DIMENSIONS), np.linspace(-2, 0, levels - 1)
    if len(rows) == 0:  # nothing is known, so nothing is marked down
        return GradeModel(weights, np.full(levels - 1, -30.0))
    seen, seen_thresholds = np.full(DIMENSIONS, 1e-8), np.full(levels - 1, 1e-8)
    random = np.random.default_rng(0)
    for _ in range(STEPS):
        batch = random.choice(len(rows), min(BATCH, len(rows)), replace=False)
        features = np.concatenate([rows[i][0] for i in batch])
        values = np.concatenate([rows[i][1] for i in batch])
        owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
        score, grade = np.bincount(owner, values * weights[features], len(batch)), grades[batch]
        reach = np.hstack([np.ones((len(batch), 1)), _logistic(score[:, None] - thresholds), np.zeros((len(batch), 1))])
        at = np.arange(len(batch))
        low, high = reach[at, grade], reach[at, grade + 1]
        chance = np.maximum(low - high, 1e-9) * len(batch)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        step = np.bincount(features, values * (slope_high - slope_low)[owner], DIMENSIONS) + SHRINKAGE * weights
        seen += step * step
        weights -= RATE * step / np.sqrt(seen)
        pull = np.bincount(grade, slope_low, levels)[1:] - np.bincount(grade, slope_high, levels)[:-1]
        seen_thresholds += pull * pull
        thresholds = np.sort(thresholds - RATE * pull / np.sqrt(seen_thresholds))
    return GradeModel(weights, thresholds)


def fit(docs: DataFrame, ratings: DataFrame, levels: int, max_rated: int = MAX_RATED) -> GradeModel:
    """Fits the model to documents (doc_id, text) with ratings (doc_id, grade).

    Grades run from 0 to levels - 1. At most `max_rated` rated documents are used, the
    same ones at every run; ratings without a grade or document are ignored.
    """
    chosen = (
        ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, levels - 1))
        .groupBy("doc_id").agg(F.min("grade").cast("long").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(word_features, REMEMBERED_WORDS)
        for batch in batches:
            features, values = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").split()
                found = [f for w in words for f in known[w]] + [REPEATED] * repeats(words)
                numbers, counts = np.unique(np.array(found, dtype="<u4"), return_counts=True)
                features.append(numbers.tobytes())
                values.append((counts / math.sqrt(max(1, len(words)))).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(features, pa.binary()), pa.array(values, pa.binary())], names=["grade", "features", "values"])

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", "text")
    table = rated.mapInArrow(run, "grade long, features binary, values binary").toArrow()
    rows = [
        (np.frombuffer(f.as_buffer(), "<u4"), np.frombuffer(v.as_buffer(), "<f4"))
        for f, v in zip(table["features"], table["values"])
    ]
    return fit_rows(rows, table["grade"].to_numpy(), levels)


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """`docs` with a column `quality`: expected_grade, top_grade_chance and accepted.

    Null and empty texts have score 0. All rows and columns are kept; a column of the
    same name is replaced.
    """
    return docs.withColumn("quality", _grade(model)("text"))


def accepted(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The rows of `docs`, with all their columns, that the model accepts."""
    return docs.where(_grade(model)("text")["accepted"])


def _grade(model: GradeModel):
    @F.pandas_udf("expected_grade double, top_grade_chance double, accepted boolean")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for texts in batches:
            reach = model.at_least(np.array([score(t) for t in texts], dtype=float))
            top = reach[:, -1]
            yield pd.DataFrame({"expected_grade": reach.sum(axis=1), "top_grade_chance": top, "accepted": top >= ACCEPT})

    return grade


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from quality and toxicity labels: 0 for junk, 1 for toxic text, 2 for good text."""
    grade: Column = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
