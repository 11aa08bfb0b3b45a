"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's fingerprint has 64 bits; bit i is set when it is set in more than half of
the hashes of the document's word shingles. Documents whose fingerprints differ in at
most `radius` bits are linked, and linked documents form components.

Only distinct fingerprints are compared. They are dealt into tiles by their population
count (number of set bits). Two fingerprints within the radius have population counts
within it as well, so tile pairs further apart are skipped; every other pair of tiles is
compared in full with exclusive-or and bit counts. A tile pair reports a spanning forest
of the links it found, never all pairs, so a large group of near copies stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.exact_dedup import located
from starmart.operators.components import connected_components
from starmart.operators.keys import lookup
from starmart.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Fingerprints in one tile: 16 bytes each, so a tile pair takes about a megabyte.
TILE_SIZE = 32_768


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    Words are separated by ASCII white space, and only A-Z are lower-cased. A text with
    fewer words than a shingle takes is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, others: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, `others`, fp) of every row; fp holds the fingerprint's bits as a signed long.

    A null text counts as empty, and a null doc_id is passed on, as are the columns `others`.
    """
    passed = ["doc_id", *others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in passed), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                names=[*passed, "fp"],
            )

    slim = docs.select(F.col("doc_id").cast("long"), *others, F.col("text").cast("binary"))
    return slim.mapInArrow(run, slim.select(*passed, F.lit(0).cast("long").alias("fp")).schema)


def tile_links(
    left: np.ndarray, right: np.ndarray, radius: int, same_tile: bool
) -> Iterator[tuple[int, int]]:
    """Spanning forest of the links between two tiles.

    Yields pairs of positions in `left` followed by `right`; for a tile against itself
    pass it twice with `same_tile`, and positions refer to `left` alone.
    """
    shift = 0 if same_tile else len(left)
    label = np.arange(shift + len(right))
    for i, value in enumerate(left):
        near = np.flatnonzero(np.bitwise_count(right ^ value) <= radius)
        if same_tile:
            near = near[near > i]
        if len(near) == 0:
            continue
        groups = np.unique(np.append(label[near + shift], label[i]))
        if len(groups) > 1:
            for other in groups[1:].tolist():
                yield int(groups[0]), other
            label[np.isin(label, groups)] = groups[0]


def links(distinct: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE) -> DataFrame:
    """Edges (u, v) that connect all fingerprints within `radius` bits of each other.

    `distinct` holds each fingerprint once as (fp, node). Transitively the edges join
    exactly the fingerprints that links join.
    """
    bits = F.bit_count("fp").cast("int")
    per_count = {r["bits"]: r["n"] for r in distinct.groupBy(bits.alias("bits")).agg(F.count("*").alias("n")).collect()}
    tiles: list[tuple[int, int]] = []  # (population count, tile number within it)
    for count in sorted(per_count):
        tiles += [(count, part) for part in range(-(-per_count[count] // tile_size))]
    edges = "u long, v long"
    if not tiles:
        return distinct.sparkSession.createDataFrame([], edges)
    first = {count: tiles.index((count, 0)) for count in per_count}
    widths = F.create_map(*[F.lit(x) for c in per_count for x in (c, -(-per_count[c] // tile_size))])
    starts = F.create_map(*[F.lit(x) for c in per_count for x in (c, first[c])])
    # The last tile a tile is compared with: that of the largest count within the radius.
    reach = {c: max(i for i, t in enumerate(tiles) if t[0] <= c + radius) for c in per_count}
    lowest = {c: min(i for i, t in enumerate(tiles) if t[0] >= c - radius) for c in per_count}
    until = F.create_map(*[F.lit(x) for c in per_count for x in (c, reach[c])])
    since = F.create_map(*[F.lit(x) for c in per_count for x in (c, lowest[c])])

    dealt = (
        distinct.withColumn("bits", bits)
        .withColumn("tile", starts[F.col("bits")] + F.pmod(F.xxhash64("fp"), widths[F.col("bits")]).cast("int"))
        .withColumn("other", F.explode(F.sequence(since[F.col("bits")], until[F.col("bits")])))
        .select(
            F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
            (F.col("tile") > F.col("other")).alias("second"), "fp", "node",
        )
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        same = key[0].as_py() == key[1].as_py()
        second = table["second"].to_numpy()
        fp, node = table["fp"].to_numpy().view(np.uint64), table["node"].to_numpy()
        left = np.flatnonzero(~second)
        order = left if same else np.concatenate((left, np.flatnonzero(second)))
        right = fp[left] if same else fp[order[len(left) :]]
        found = np.array(list(tile_links(fp[left], right, radius, same)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"u": node[order[found[:, 0]]], "v": node[order[found[:, 1]]]})

    return dealt.groupBy("a", "b").applyInArrow(compare, edges)


def components(prints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE) -> DataFrame:
    """(fp, root, component_id) of every fingerprint in `prints` (doc_id, fp) that has a doc_id.

    `root` is the smallest fingerprint of the component and names it. The smallest doc_id,
    `component_id`, may be that of other components too, when rows share a doc_id.
    """
    distinct = materialize(
        prints.where(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    )
    edges = links(distinct.select("fp", F.col("fp").alias("node")), radius, tile_size)
    linked = materialize(
        distinct.join(connected_components(edges).select(F.col("node").alias("fp"), F.col("component").alias("root")), "fp")
    )
    least = materialize(linked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = lookup(linked, least, "root").select("fp", "root", "component_id")
    return distinct.join(named, "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("component_id", "first_id").alias("component_id")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    `fingerprint` is 16 lower-case hex digits, and `component_id` the smallest doc_id
    reachable over links. Texts without words have fingerprint zero and are linked like
    any other. Rows without doc_id get their fingerprint and the component of the others
    with it, or null. An empty table gives an empty result; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    return prints.join(components(prints, radius, tile_size), "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """The rows of `docs`, with all their columns, less all but one row of each component.

    The row with the smallest doc_id stays; of several with it, the first in its file. Each
    row is judged by its own text, also when others share its doc_id. Rows without doc_id stay.
    """
    rows = located(docs)
    place = ("file", "row")
    prints = materialize(fingerprints(rows.select("document.doc_id", "document.text", *place), shingle_words, place))
    found = materialize(prints.join(components(prints, radius), "fp").where("doc_id IS NOT NULL").drop("fp"))
    heads = found.where("doc_id = component_id")
    shared = heads.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("root")
    rivals = lookup(heads, materialize(shared), "root", "left_semi")
    first = rivals.groupBy("root").agg(F.min(F.struct(*place)).alias("first"))
    again = lookup(rivals, materialize(first), "root", "inner").where(F.struct(*place) != F.col("first"))
    repeats = materialize(found.where("doc_id != component_id").select(*place).unionByName(again.select(*place)))
    return lookup(rows, repeats, list(place), "left_anti").select("document.*")
