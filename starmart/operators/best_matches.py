"""The items with the highest scalar product for every user, without scoring all pairs.

Users that point almost the same way are taken as a group: a centre and the largest distance
from it. For all of a group at once, an item's score lies within that distance times the item's
length of its score with the centre. Items that cannot be among the best of any user in the
group are left out, and only the others are scored, so the result is that of all pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

# Directions taken from the users themselves; which ones does not change the result.
CENTRES = 512
USERS_AT_ONCE = 500
SCORES_AT_ONCE = 2_000_000
SLACK = 1e-6  # for rounding, relative to an item's length


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def _grouped(users: DataFrame) -> DataFrame:
    """The users with their nearest centre and the distance of their direction from it."""
    chosen = users.orderBy(F.xxhash64("id"), "id").limit(CENTRES).select("features").collect()
    centres = np.unique(_directions(np.array([r[0] for r in chosen], float)), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toward = _directions(_matrix(batch["features"]))
            nearest = (toward @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            away = np.linalg.norm(toward - centres[nearest], axis=1)
            away[~toward.any(axis=1)] = 0  # to a user without direction all items are equal
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(centres[nearest].tolist(), pa.list_(pa.float64())), pa.array(nearest), pa.array(away)],
                names=[*batch.schema.names, "toward", "centre", "away"],
            )

    return materialize(users.select("id", "features", "wanted").mapInArrow(
        place, "id int, features array<float>, wanted long, toward array<double>, centre long, away double"
    ))


def best_matches(users: DataFrame, items: DataFrame) -> DataFrame:
    """(user, item, score) of the `wanted` best items, or all if there are fewer, for every user.

    Both tables hold an int `id` and `features`, a vector of floats; users also hold `wanted`.
    """
    placed = _grouped(users)
    keys = ["wanted", "centre"]
    # Their number depends on the centres and the different values of `wanted`, not on the users.
    groups = placed.groupBy(*keys).agg(F.max("away").alias("away"), F.first("toward").alias("toward"), F.count(F.lit(1)).alias("n")).orderBy(*keys).collect()
    centres, away = np.array([g.toward for g in groups]), np.array([g.away for g in groups])
    wanted = np.array([g.wanted for g in groups])

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Items in portions, with their scores for every group's centre and how far these may be off."""
        for batch in batches:
            step = max(1, SCORES_AT_ONCE // len(groups))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                vectors = _matrix(part["features"])
                yield part, vectors @ centres.T, np.linalg.norm(vectors, axis=1)[:, None] * (away + SLACK)

    def surest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per group, the `wanted` highest scores that an item surely reaches."""
        classes = {n: np.flatnonzero(wanted == n) for n in np.unique(wanted).tolist()}
        best = {n: np.empty((0, len(c))) for n, c in classes.items()}
        for _, scores, off in bounds(batches):
            low = scores - off
            for n, columns in classes.items():
                found = np.concatenate((best[n], low[:, columns]))
                best[n] = np.partition(found, -n, axis=0)[-n:] if len(found) > n else found
        for n, columns in classes.items():
            yield pa.RecordBatch.from_arrays([pa.array(columns), pa.array(list(best[n].T), pa.list_(pa.float64()))], names=["group", "low"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores, off in bounds(batches):
            item, group = np.nonzero(scores + off >= least)
            yield pa.RecordBatch.from_arrays([pa.array(group), *part.select(["id", "features"]).take(pa.array(item)).columns], names=["group", "id", "features"])

    items = items.select("id", "features")
    low = items.mapInArrow(surest, "group long, low array<double>").groupBy("group").agg(F.sort_array(F.flatten(F.collect_list("low")), False).alias("low"))
    numbered = users.sparkSession.createDataFrame(
        [(i, g.wanted, g.centre, -(-g.n // USERS_AT_ONCE)) for i, g in enumerate(groups)], "group long, wanted long, centre long, blocks long"
    )
    least = np.full(len(groups), -np.inf)
    for group, value in low.join(F.broadcast(numbered), "group").select("group", F.get("low", F.col("wanted").cast("int") - 1)).collect():
        least[group] = -np.inf if value is None else value

    vector = F.struct("id", "features")
    near = items.mapInArrow(within, "group long, id int, features array<float>").groupBy("group").agg(F.collect_list(vector).alias("items"))
    blocks = placed.join(F.broadcast(numbered), keys).groupBy("group", "wanted", F.expr("pmod(xxhash64(id), blocks)").alias("block")).agg(F.collect_list(vector).alias("users"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                who, what = (batch[c].slice(i, 1).flatten() for c in ("users", "items"))
                vectors = _matrix(what.field("features")).T
                n, step = min(batch["wanted"][i].as_py(), len(what)), max(1, SCORES_AT_ONCE // len(what))
                for some in (who.slice(at, step) for at in range(0, len(who), step)):
                    scores = _matrix(some.field("features")) @ vectors
                    best = np.argpartition(scores, -n, axis=1)[:, -n:]
                    yield pa.RecordBatch.from_arrays([
                        some.field("id").take(pa.array(np.repeat(np.arange(len(some)), n))), what.field("id").take(pa.array(best.ravel())),
                        pa.array(np.take_along_axis(scores, best, axis=1).ravel()),
                    ], names=["user", "item", "score"])

    return blocks.join(near, "group").select("wanted", "users", "items").mapInArrow(score, "user int, item int, score double")


# These functions run in Python workers; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
