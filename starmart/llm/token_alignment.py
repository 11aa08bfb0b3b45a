"""How the tokens of two tokenizers overlap, text by text and over a whole corpus.

Both tokenizers cut the same bytes, so a text gives two rising lists of byte offsets at
which tokens end. Merging the two lists yields everything: each step of the merge meets one
pair of overlapping tokens, and offsets found in both lists cut the text into groups.

The merge is divided by merge paths. The steps of many texts, laid end to end, are cut into
pieces of equal length; a binary search along each cut's diagonal finds how many tokens of
either side come before it. The pieces are then independent and advance side by side, one
numpy operation for all of them. Groups that run over the border of two pieces are stitched
from the group ends that the pieces report.

Corpus counts of token pairs are a grouped sum in Spark. Frequent pairs, of bounded number,
are broadcast for the last pass over the texts; links of all other pairs are joined with
their counts by a shuffle, in which no key is frequent.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.bpe import byte_symbols
from starmart.llm.token_files import Encoder
from starmart.llm.words import Words, portions
from starmart.session import materialize, scratch_path

PIECE_STEPS = 128
TOKENS_AT_ONCE = 400_000
REMEMBERED_WORDS = 350_000
# Pairs that a task counts before it hands them on.
PAIRS_AT_ONCE = 1_500_000
# Pairs broadcast with their counts; 17 bytes each.
MOST_FREQUENT = 1 << 20
SPACE = "▁"  # stands for a space in SentencePiece vocabularies


def merge_path(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges two rising lists that end alike, equal values of the first list first.

    Returns for every step the next place in either list, and whether the step closes a
    group: it takes a value of the second list that the first one holds too. At all other
    steps the two next tokens overlap, and each overlapping pair is met once.
    """
    n, m = len(a_ends), len(b_ends)
    never = np.full(PIECE_STEPS + 1, np.iinfo(np.int64).max)
    a, b = np.concatenate([a_ends, never]), np.concatenate([b_ends, never])
    cuts = np.arange(0, n + m, PIECE_STEPS)
    low, high = np.maximum(0, cuts - m), np.minimum(cuts, n)
    while (apart := low < high).any():
        middle = (low + high) // 2
        before = a[middle] <= b[cuts - middle - 1]
        low, high = np.where(apart & before, middle + 1, low), np.where(apart & ~before, middle, high)
    i, j = low, cuts - low
    taken = np.empty((PIECE_STEPS, len(cuts)), np.int32)
    values = np.empty((PIECE_STEPS, len(cuts)), np.int64)
    for step in range(PIECE_STEPS):
        next_a, next_b = a.take(i), b.take(j)
        taken[step] = i
        np.minimum(next_a, next_b, out=values[step])
        i += next_a <= next_b
        np.subtract(cuts + (step + 1), i, out=j)
    at_a, values = taken.T.ravel()[: n + m], values.T.ravel()[: n + m]
    closes = np.diff(values, prepend=-1) == 0  # across the borders of pieces too
    return at_a, np.arange(n + m, dtype=np.int32) - at_a, closes


class TwoTokenizers:
    """Token ids of texts by a byte-level file (A) and a SentencePiece file (B)."""

    def __init__(self, a_file: str, b_file: str):
        self.a = Encoder(a_file, special_tokens=False, remembered=REMEMBERED_WORDS)
        self.b = SentencePieceProcessor(model_file=b_file)
        byte_of = {c: i for i, c in enumerate(byte_symbols())}
        entries = (self.a.library.id_to_token(i) or "" for i in range(self.a.library.get_vocab_size()))
        self.a_bytes = [bytes(map(byte_of.__getitem__, t)) if all(c in byte_of for c in t) else t.encode() for t in entries]
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        if any(SPACE in self.b.id_to_piece(i).lstrip(SPACE) for i in range(self.b.vocab_size())):
            raise ValueError("a piece spans two words")
        self.known: dict[str, bytes | None] = {}

    def _b_codes(self, words: list[str]) -> list[bytes | None]:
        """The B ids of each word with a space before it; None if they do not give it back."""
        known = self.known
        new = [w for w in words if w not in known]
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = words
        for word, ids in zip(new, self.b.encode(new, num_threads=1)):
            ids = ids or [self.b.piece_to_id(SPACE)]
            spelled = b"".join(map(self.b_bytes.__getitem__, ids))
            known[word] = struct.pack(f"<{len(ids)}I", *ids) if spelled == b" " + word.encode() else None
        return list(map(known.__getitem__, words))

    def ids(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Both lists of ids for each text with a space before it (little-endian, 32 bits).

        Empty texts have none, and neither have those that B does not give back byte by byte.
        A is byte-level, so it gives back any text.
        """
        # B may join several spaces, so texts are cut at single ones only.
        whole = [i for i, t in enumerate(texts) if t.startswith(" ") or "  " in t]
        words = list(texts)
        for i in whole:
            words[i] = ""
        table = Words(words)
        codes = self._b_codes(table.distinct)
        b = [i.astype("<u4", copy=False).tobytes() for i in table.ids([c or b"" for c in codes])]
        lost = np.concatenate([[0], np.cumsum(np.array([c is None for c in codes])[table.places])])
        lost = lost[table.bounds[1:]] > lost[table.bounds[:-1]]
        for i, code in zip(whole, self._b_codes([texts[i] for i in whole])):
            b[i], lost[i] = code or b"", code is None
        a = self.a.ids([" " + t for t in texts])
        return [
            (b"", b"") if gone or not t else (x.astype("<u4", copy=False).tobytes(), y) for t, x, y, gone in zip(texts, a, b, lost)
        ]


@functools.lru_cache(maxsize=1)
def load(a_file: str, b_file: str) -> TwoTokenizers:
    """The tokenizers of two files, kept between the tasks of one Python worker."""
    return TwoTokenizers(a_file, b_file)


class Aligned:
    """The alignment of several texts, whose tokens are merged as one sequence.

    All texts end a token on both sides, so no group or link crosses from one to the next.
    """

    def __init__(self, a: list[bytes], b: list[bytes], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = np.frombuffer(b"".join(a), "<u4"), np.frombuffer(b"".join(b), "<u4")
        self.n_a, self.n_b = (np.fromiter((len(x) // 4 for x in side), np.int64, len(side)) for side in (a, b))
        self.at_a, self.at_b, self.closes = merge_path(np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b]))
        steps = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])
        self.n_groups = np.diff(np.concatenate([[0], np.cumsum(self.closes)])[steps])
        self.n_links = np.diff(steps) - self.n_groups

    def pairs(self) -> np.ndarray:
        """The two token ids of every link as one number, in order."""
        links = ~self.closes
        return (self.a[self.at_a[links]].astype(np.int64) << 32) | self.b[self.at_b[links]]

    def groups(self, labels: pa.Array, b_from: int) -> list[memoryview]:
        """Every text's groups, written as `a1,a2|b1;a3|b2,b3`.

        `labels` holds each id as text inside and at the end of a list, those of B from
        `b_from` on.
        """
        if not len(self.a):
            return [memoryview(b"")] * len(self.n_a)
        a_stop, b_stop = self.at_a[self.closes].astype(np.int64), self.at_b[self.closes] + np.int64(1)
        a_size, b_size = np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        a_code, b_code = 2 * self.a.astype(np.int64), 2 * self.b.astype(np.int64) + b_from
        a_code[a_stop - 1] += 1
        b_code[b_stop - 1] += 1
        order[np.arange(len(self.a)) + np.repeat(b_stop - b_size, a_size)] = a_code
        order[np.arange(len(self.b)) + np.repeat(a_stop, b_size)] = b_code
        written = labels.take(pa.array(order))
        offsets = np.frombuffer(written.buffers()[1], np.int64)
        ends = offsets[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])]
        data = memoryview(written.buffers()[2])
        return [data[x : max(x, y - 1)] for x, y in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _labels(tokenizers: TwoTokenizers) -> tuple[pa.Array, int]:
    a = [f"{i}{end}" for i in range(len(tokenizers.a_bytes)) for end in ",|"]
    b = [f"{i}{end}" for i in range(len(tokenizers.b_bytes)) for end in ",;"]
    return pa.array(a + b, pa.large_string()), len(a)


def encoded(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Stores both tokenizers' ids of every row of `docs` (doc_id, text), with a number for the row.

    Null and empty texts have no ids, and neither have texts that a tokenizer does not give
    back byte by byte with a space before them. Repeated rows and null ids are kept; other
    columns are ignored. Every worker reads the two files at the given paths.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load(a_file, b_file)
        for batch in batches:
            for start, texts in portions(batch["text"]):
                a, b = zip(*tokenizers.ids(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(start, len(texts)), batch["doc_id"].slice(start, len(texts)), pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                    names=["row", "doc_id", "a", "b"],
                )

    path = scratch_path(docs.sparkSession, "two-tokenizers")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    rows.mapInArrow(run, "row long, doc_id long, a binary, b binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _alignments(batches: Iterator[pa.RecordBatch], tokenizers: TwoTokenizers) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """The rows in portions of bounded size, with their alignments."""
    sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in (tokenizers.a_bytes, tokenizers.b_bytes)]
    for batch in batches:
        a, b = batch["a"].to_pylist(), batch["b"].to_pylist()
        held = np.cumsum([len(x) + len(y) for x, y in zip(a, b)]) // (4 * TOKENS_AT_ONCE)
        cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(a)]
        for x, y in zip(cuts[:-1], cuts[1:]):
            if y > x:
                yield batch.slice(x, y - x), Aligned(a[x:y], b[x:y], *sizes)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def pair_counts(rows: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """(pair, links, best): links of every linked pair of ids, and whether no other pair with the same B id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, aligned in _alignments(batches, load(a_file, b_file)):
            links = np.sort(aligned.pairs())
            first = np.flatnonzero(np.diff(links, prepend=-1))
            pairs, counts = _summed(np.concatenate([pairs, links[first]]), np.concatenate([counts, np.diff(first, append=len(links))]))
            if len(pairs) > PAIRS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])
                pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])

    counts = materialize(rows.select("a", "b").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    # One row for each id of the vocabulary at most.
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("most"))
    return counts.withColumn("b_id", b_id).join(F.broadcast(most), "b_id").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def frequent_pairs(counts: DataFrame, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most `most` pairs, in order, with their links and whether they are the best.

    They are all pairs with at least as many links as some power of two.
    """
    digits = F.length(F.bin("links"))
    sizes = counts.groupBy(digits.alias("digits")).agg(F.count(F.lit(1)).alias("n")).collect()  # a row a power of two
    least, held = 64, 0
    for size, n in sorted(sizes, reverse=True):
        held += n
        if held > most:
            break
        least = size
    table = counts.where(digits >= least).toArrow().sort_by("pair")
    return tuple(table[c].to_numpy() for c in ("pair", "links", "best"))


def link_counts(rows: DataFrame, a_file: str, b_file: str, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """(row, n_best, count_sum) of every row that `encoded` stored.

    A link counts as often as its pair of ids is linked in all rows together. `n_best` is
    the number of links whose pair is linked most often among the pairs with its B id, and
    `count_sum` the sum over all links.
    """
    spark = rows.sparkSession
    counts = pair_counts(rows, a_file, b_file)
    frequent = spark.sparkContext.broadcast(frequent_pairs(counts, most_frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = frequent.value
        links, best = np.append(links, 0), np.append(best, False)
        for batch, aligned in _alignments(batches, load(a_file, b_file)):
            found = aligned.pairs()
            place = np.searchsorted(pair, found)
            known = np.append(pair, -1)[place] == found
            place[~known] = len(pair)
            ends = np.concatenate([[0], np.cumsum(aligned.n_links)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[ends]) for x in (best, links)]
            rare = np.concatenate([[0], np.cumsum(~known)])[ends]
            others = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(found[~known]))
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), others], names=["row", "n_best", "count_sum", "rare"])

    part = materialize(rows.select("row", "a", "b").mapInArrow(run, "row long, n_best long, count_sum long, rare array<long>"))
    rest = (
        part.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
        .select("row", F.col("best").cast("long").alias("n_best"), F.col("links").alias("count_sum"))
    )
    return part.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )


def alignment(rows: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups) of every row that `encoded` stored.

    `groups` lists the ids of each group, A before B: `a1,a2|b1;a3|b2,b3`. It is empty for
    a row without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load(a_file, b_file)
        labels, b_from = _labels(tokenizers)
        for batch, aligned in _alignments(batches, tokenizers):
            numbers = [aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links]
            texts = pa.array([str(g, "ascii") for g in aligned.groups(labels, b_from)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *map(pa.array, numbers), texts],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"],
            )

    return rows.mapInArrow(run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string")
