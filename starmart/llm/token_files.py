"""Token ids in binary files that give random access to any token.

The files use directly addressable codes. An id is split into chunks of eight bits, lowest
first. Level 0 holds the first chunk of every id; a bitmap marks ids that continue on the
next level, which holds only their next chunks, and so on. To find an id's chunk on the
next level one counts the bitmap's marks before it; a rank directory stores that count
for every 512 bits, so an access reads one chunk and at most 64 bytes of bitmap a level,
and never decodes a block. Ids below 256 take one byte, those below 65536 two, and each
level's bitmap one bit an entry.

A file holds whole documents in ascending order of doc_id:

    8 bytes   b"DACIDS01"
    8 x 3     number of ids, documents and levels
    levels x 8  number of chunks of each level
    documents x 8 x 2  doc_id, and number of ids before the document in this file
    per level: chunks, then (but for the last) bitmap and rank directory

All numbers are little-endian and of 64 bits; directories hold them too.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.bpe import BYTE_LEVEL_WORDS, byte_symbols, has_new_letters
from starmart.llm.memo import Remembered
from starmart.llm.shared_files import reading, written
from starmart.llm.words import Words, portions
from starmart.session import materialize, scratch_path

MAGIC = b"DACIDS01"
CHUNK_BITS = 8
RANK_BITS = 512
END_ID = 0
NO_DOC_ID = -(2**63)  # stands for a missing doc_id in a file
# A file is closed once it holds this many ids, which bounds a task's memory.
IDS_PER_FILE = 8_000_000
REMEMBERED_WORDS = 700_000
FIRST = "\0"  # marks a text's first word, before which no space stands


def pack(ids: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Chunks per level, and the levels' chunks, bitmaps and rank directories in order."""
    counts, parts = [], []
    rest = ids.astype(np.uint64)
    while True:
        counts.append(len(rest))
        parts.append((rest & np.uint64(2**CHUNK_BITS - 1)).astype(np.uint8).tobytes())
        rest = rest >> np.uint64(CHUNK_BITS)
        more = rest > 0
        if not more.any():
            return counts, parts
        bits = np.packbits(np.pad(more, (0, -len(more) % RANK_BITS)), bitorder="little")
        marks = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.int64)
        parts += [bits.tobytes(), (np.cumsum(marks) - marks).astype("<i8").tobytes()]
        rest = rest[more]


def write_file(path: str, doc_ids: list[int], ids: list[np.ndarray]) -> None:
    """Writes the documents' ids; both lists are in the file's order."""
    lengths = np.array([len(i) for i in ids], dtype=np.int64)
    counts, parts = pack(np.concatenate(ids))
    with written(path) as out:
        out.write(MAGIC + struct.pack("<3q", lengths.sum(), len(ids), len(counts)))
        out.write(np.array(counts, "<i8").tobytes())
        out.write(np.array(doc_ids, "<i8").tobytes() + (np.cumsum(lengths) - lengths).astype("<i8").tobytes())
        for part in parts:
            out.write(part)


class TokenFile:
    """A file of token ids; `file[i]` is any token, `file.range(a, b)` a run of them."""

    def __init__(self, path: str):
        self.source = reading(path)
        if self._bytes(0, 8) != MAGIC:
            raise ValueError(f"not a file of token ids: {path}")
        self.length, documents, levels = struct.unpack("<3q", self._bytes(8, 24))
        counts = self._numbers(32, levels)
        at = 32 + 8 * levels
        self.doc_ids, self.starts = self._numbers(at, documents), self._numbers(at + 8 * documents, documents)
        at += 16 * documents
        self.levels = []  # where chunks, bitmap and directory begin
        for n in counts.tolist():
            blocks = -(-n // RANK_BITS)
            self.levels.append((at, at + n, at + n + blocks * RANK_BITS // 8))
            at += n + blocks * (RANK_BITS // 8 + 8)

    def _bytes(self, at: int, size: int) -> bytes:
        return self.source.read_at(size, at)

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self._bytes(at, 8 * n), "<i8")

    def _rank(self, level: int, i: int) -> int:
        """Marks before position i of the level's bitmap."""
        _, bitmap, directory = self.levels[level]
        block, inside = divmod(i, RANK_BITS)
        if inside == 0 and i:  # the end of a full block has no entry of its own after the last
            block, inside = block - 1, RANK_BITS
        bits = np.unpackbits(np.frombuffer(self._bytes(bitmap + block * RANK_BITS // 8, -(-inside // 8)), np.uint8), bitorder="little")
        return int(self._numbers(directory + 8 * block, 1)[0]) + int(bits[:inside].sum())

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.length:
            raise IndexError(i)
        return int(self.range(i, i + 1)[0])

    def range(self, start: int, end: int) -> np.ndarray:
        """The ids from start up to end, read from their own places alone."""
        ids = np.zeros(end - start, np.uint32)
        where = np.arange(end - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if end <= start:
                break
            values = np.frombuffer(self._bytes(chunks + start, end - start), np.uint8)
            ids[where] |= values.astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            if level == len(self.levels) - 1:
                break
            bits = np.frombuffer(self._bytes(bitmap + start // 8, -(-end // 8) - start // 8), np.uint8)
            more = np.unpackbits(bits, bitorder="little")[start % 8 :][: end - start].astype(bool)
            where = where[more]
            start = self._rank(level, start)
            end = start + len(where)
        return ids


class Encoder:
    """Ids of whole texts by the tokenizers library, for byte-level BPE files.

    Distinct words are encoded by the library's model once and remembered. White space
    begins a word, so a text can be cut before each single space.
    """

    def __init__(self, path: str, special_tokens: bool = True, remembered: int = REMEMBERED_WORDS):
        """Without `special_tokens`, their strings in a text are ordinary text."""
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = not special_tokens
        self.library.no_truncation()
        self.library.no_padding()
        model, symbols, words = self.library.model, byte_symbols(), regex.compile(BYTE_LEVEL_WORDS).findall

        def encode(word: str) -> bytes:
            ids = [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(symbols))]
            return struct.pack(f"<{len(ids)}I", *ids)

        marks = Remembered(encode, remembered // 10)

        def encode_unit(unit: str) -> bytes:
            text = unit[1:] if unit.startswith(FIRST) else " " + unit
            # Punctuation and short words come back at once in other company.
            return b"".join([marks[w] if len(w) < 4 else encode(w) for w in words(text)])

        self.unit = Remembered(encode_unit, remembered)
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([*map(re.escape, added), r"\s ", FIRST])).search

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text.

        The library cuts texts where white space follows white space, and those with new letters.
        """
        whole = [i for i, t in enumerate(texts) if self.whole(t) or has_new_letters(t)]
        rest = [FIRST + t for t in texts]
        for i in whole:
            rest[i] = FIRST
        table = Words(rest)
        found = table.ids([self.unit[w] for w in table.distinct])
        for i in whole:
            found[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, dtype=np.uint32)
        return found


@functools.lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    """The encoder of a file, kept between the tasks of one Python worker."""
    return Encoder(path)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Writes every text's ids, each followed by `END_ID`, and returns the list of files.

    Documents are dealt out in ranges of doc_id and sorted, so the files, taken in the
    order of (part, number), hold them in ascending order; rows that repeat a doc_id
    follow each other, and rows without one come first, as `NO_DOC_ID`. Null texts are
    empty and give the end id alone. Returns part, number, path, n_tokens and start (ids
    in all files before).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4")
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        held = number = 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/tokens-{part:06d}-{number:05d}.bin"
            write_file(path, doc_ids, ids)
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": path, "n_tokens": held}])

        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for start, texts in portions(batch["text"]):
                for doc_id, found in zip(names[start:], encoder.ids(texts)):
                    doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
                    ids.append(np.append(found, end))
                    held += len(ids[-1])
                    if held >= ids_per_file:
                        yield close()
                        doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    files = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(order[0]).sortWithinPartitions(*order)
        .mapInArrow(run, "part long, number long, path string, n_tokens long")
    )
    # One row per file: few, whatever the number of documents.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")
    return files.select("*", before.alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from its file.

    `start` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                ends = np.append(file.starts[1:], file.length)
                sums = []
                for first in range(0, len(ends), 1000):  # a thousand documents at a time
                    last = min(first + 1000, len(ends))
                    base = int(file.starts[first])
                    ids = file.range(base, int(ends[last - 1])).astype("<u4")
                    sums += [zlib.crc32(ids[a - base : b - base]) for a, b in zip(file.starts[first:last], ends[first:last])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.doc_ids == NO_DOC_ID),
                     pa.array(file.starts + start), pa.array(ends - file.starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(n, "path").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenized(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Writes the documents' tokens to `folder` (default: a new shared one) and reads them back."""
    return read_documents(write_tokens(docs, tokenizer_file, folder or scratch_path(docs.sparkSession, "tokens")))
