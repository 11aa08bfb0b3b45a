"""Byte-pair encoding and decoding as a streaming transducer.

Merging depends on what follows: a later character can keep two earlier symbols apart.
How far it can reach is a property of the merge list. `Merges.lookahead` computes a bound
from the list: a merge of (u, v) fails if v is taken first by a better-ranked merge
(v, y), which in turn needs y to be formed and not taken first, and so on; ranks fall
along such a chain, so one pass over the list finds the longest. Symbols are fed in
pieces, and a token is emitted once the lookahead behind it has been read, after which
the text before it is forgotten. Memory stays constant for a word of any length.

Decoding feeds one token at a time to a state machine that holds at most the few bytes of
an unfinished character.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from starmart.llm.memo import Remembered
from starmart.llm.words import Words, portions

# Encoded words remembered by a task; about 200 bytes each.
REMEMBERED_WORDS = 150_000


@functools.cache
def byte_symbols() -> str:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, other bytes for the characters
    from U+0100 on, in order.
    """
    spare = iter(range(256, 512))
    return "".join(
        chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(spare)) for b in range(256)
    )


@functools.cache
def _new_letters() -> re.Pattern:
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    codes = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(c) == "Cn"]
    firsts = [c for c, before in zip(codes, [-1, *codes]) if c != before + 1]
    lasts = [c for c, after in zip(codes, [*codes[1:], -1]) if c + 1 != after]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(firsts, lasts)) + "]")


_HIGH = re.compile("[\u0800-\U0010ffff]")


def has_new_letters(text: str) -> bool:
    """Does the text hold letters or digits newer than this Python's Unicode tables?

    Libraries bring tables of their own, so they may cut and lower-case such characters
    differently; the tokenizer's own library has to decide.
    """
    return not text.isascii() and _HIGH.search(text) is not None and _new_letters().search(text) is not None


class Merges:
    """A merge list with its vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.rank = {(a, b): i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.lookahead = self._lookahead(merges)

    def _length(self, token: str) -> int:
        return len(token.removesuffix(self.word_end)) if self.word_end else len(token)

    def _lookahead(self, merges: list[tuple[str, str]]) -> int:
        """Symbols to read behind a token before no later text can change it."""
        formed: dict[str, int] = {}  # how far behind a token its forming depends on the text
        taken: dict[str, int] = {}  # the same for whether a better-ranked merge takes it
        for u, v in merges:
            width = self._length(v)
            behind_v = max(formed.get(v, 0), taken.get(v, 0))
            token = u.removesuffix(self.word_end) + v if self.word_end else u + v
            formed[token] = max(formed.get(token, 0), behind_v, formed.get(u, 0) - width)
            taken[u] = max(taken.get(u, 0), width + behind_v)
        return max([1, *formed.values(), *taken.values()])

    def merge(self, symbols: list[str]) -> list[str]:
        """All merges applied to the symbols, best rank first, from the left."""
        rank = self.rank.get
        never = len(self.rank)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != never:
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), never)
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), never)
        return symbols

    def stream(self, pieces: Iterable[str]) -> Iterator[str]:
        """The tokens of one word whose byte symbols arrive in pieces."""
        held = ""
        for piece in pieces:
            held += piece
            # The last symbol may still turn out to end the word.
            stable = len(held) - 1 - self.lookahead
            if stable <= self.lookahead:
                continue
            done = 0
            for token in self.merge(list(held[:-1])):
                if done + len(token) > stable:
                    break
                done += len(token)
                yield token
            held = held[done:]
        if held:
            yield from self.merge([*held[:-1], held[-1] + self.word_end])

    def word(self, word: str) -> list[int]:
        """Token ids of one word; symbols missing from the vocabulary are left out."""
        symbols = word.encode("utf-8", "replace").decode("latin-1").translate(byte_symbols())
        step = 4 * self.lookahead
        if len(symbols) <= step:
            tokens = self.merge([*symbols[:-1], symbols[-1] + self.word_end])
            return [self.vocabulary[t] for t in tokens if t in self.vocabulary]
        pieces = (symbols[i : i + step] for i in range(0, len(symbols), step))
        return [self.vocabulary[t] for t in self.stream(pieces) if t in self.vocabulary]


class Tokenizer:
    """Encodes and decodes as a tokenizer file (JSON) of the BPE kind describes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = Merges(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*model["vocab"].values(), *self.added.values()]) + 1)
        for token, i in (model["vocab"] | self.added).items():
            self.tokens[i] = token
        self.joined_by_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        steps = _flat(spec.get("normalizer"), "normalizers")
        self.composes = any(s["type"] == "NFC" for s in steps)
        self.lowers = any(s["type"] == "Lowercase" for s in steps)
        splits = _flat(spec["pre_tokenizer"], "pretokenizers")
        own = [s["pattern"]["Regex"] for s in splits if s["type"] == "Split"]
        self.words = regex.compile(own[0] if own else BYTE_LEVEL_WORDS).findall
        self.library = Library.from_file(path)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.byte_of = {c: i for i, c in enumerate(byte_symbols())}

        self.word = Remembered(self._word, REMEMBERED_WORDS)
        self.unit = Remembered(self.encode, REMEMBERED_WORDS)

    def _word(self, word: str) -> bytes:
        ids = self.merges.word(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        if has_new_letters(text):
            if self.library.normalizer:
                text = self.library.normalizer.normalize_str(text)
            words = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
            return b"".join(map(self.word.__getitem__, words))
        if self.composes:
            text = unicodedata.normalize("NFC", text)
        if self.lowers:  # character by character, so a final sigma is like any other
            text = text.replace("Σ", "σ").lower()
        return b"".join(map(self.word.__getitem__, self.words(text)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        return b"".join(
            struct.pack("<I", self.added[part]) if part in self.added else self._plain(part)
            for part in self.special.split(text)
        )

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text. If no word holds a space, texts are cut at spaces first."""
        if self.words("a b") != ["a", "b"]:
            return [np.frombuffer(self.encode(t), "<u4") for t in texts]
        table = Words(texts)
        return table.ids([self.unit[w] for w in table.distinct])

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids in pieces, one for each token.

        Without a byte-level decoder, a token's text is its vocabulary entry, and spaces
        separate tokens. Otherwise bytes become text as soon as a character is whole.
        """
        if not self.joined_by_bytes:
            for i, token in enumerate(map(self.tokens.__getitem__, ids)):
                yield token if i == 0 else " " + token
            return
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for token in map(self.tokens.__getitem__, ids):
            known = all(c in self.byte_of for c in token)
            yield machine.decode(bytes(map(self.byte_of.__getitem__, token)) if known else token.encode())
        yield machine.decode(b"", final=True)


# How byte-level vocabularies cut text into words when their file names no pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _flat(step: dict | None, inner: str) -> list[dict]:
    if step is None:
        return []
    return step[inner] if step["type"] == "Sequence" else [step]


@functools.lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    """The tokenizer of a file, kept between the tasks of one Python worker."""
    return Tokenizer(path)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encodes and decodes every text of `docs` (doc_id, text) with a tokenizer file.

    Returns doc_id, ids (little-endian unsigned 32-bit integers), n_tokens and decoded.
    Null texts count as empty and give no tokens. Repeated rows are each returned; other
    columns are ignored. Every worker reads the file at the given path.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_file)
        for batch in batches:
            names = batch["doc_id"]
            for start, part in portions(batch["text"]):
                ids = tokenizer.encode_all(part)
                texts = ["".join(tokenizer.decode(i.tolist())) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [names.slice(start, len(part)), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array(map(len, ids), pa.int64()), pa.array(texts, pa.string())],
                    names=["doc_id", "ids", "n_tokens", "decoded"],
                )

    slim = docs.select(F.col("doc_id").cast("long"), "text")
    return slim.mapInArrow(run, "doc_id long, ids binary, n_tokens long, decoded string")
