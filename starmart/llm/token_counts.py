"""Token counts under a unigram vocabulary, without producing the tokens.

A text's tokens are the most probable way to cut it into vocabulary pieces. No piece
spans the space between two words, so a text's count is the sum of its words' counts.
Distinct words are inserted in a trie. Each node keeps the best score of its prefix and
the tokens that score takes, computed once from the nodes above it, so words that begin
alike share the work; a word's count is that of its last node.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.memo import Remembered
from starmart.llm.words import Words, portions

SPACE = "▁"
# Trie nodes and words remembered by a task; a node takes about 200 bytes, a word 150.
MOST_NODES = 400_000
MOST_WORDS = 500_000
# Longer prefixes are not kept: hardly any two words share them.
DEEPEST = 256

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


def zipf_vocabulary(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece file's pieces by Zipf's law.

    Files of merge vocabularies hold ranks, not probabilities; a piece's probability is
    taken as inversely proportional to its rank.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i) for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


class PrefixTrie:
    """Best scores and token counts of all prefixes of the words inserted so far."""

    def __init__(self, vocabulary: dict[str, float], most_nodes: int = MOST_NODES):
        if any(SPACE in p.lstrip(SPACE) for p in vocabulary):
            raise ValueError("a piece spans two words")
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary), default=1)
        # Pieces and their endings: a string that is neither ends no longer piece.
        self.endings: dict[str, float | None] = {p[i:]: None for p in vocabulary for i in range(1, len(p))}
        self.endings |= vocabulary
        # A character without a piece is written as its bytes, each rarer than any piece.
        self.byte_score = min(vocabulary.values(), default=0.0) - 1.0
        self.most_nodes = most_nodes
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]  # score, and tokens as a negative number

    def count(self, word: str) -> int:
        """Tokens of one word; of equally probable ways to cut it, the shortest."""
        if len(self.best) >= self.most_nodes:
            self.clear()
        node, path = 0, [self.best[0]]
        for end, char in enumerate(word, 1):
            node, above = self.children.get((node, char)), node
            if node is not None:
                path.append(self.best[node])
            else:
                path.append(self._forward(word, end, path))
                if end <= DEEPEST:
                    node = self.children[above, char] = len(self.best)
                    self.best.append(path[-1])
            if len(path) > self.longest:
                del path[0]
        return -path[-1][1]

    def _forward(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Best way to reach `end`; `path` holds the best ways to reach the places before."""
        options = []
        ending = self.endings.get
        for back in range(1, len(path) + 1):
            piece = ending(word[end - back : end], 1.0)
            if piece == 1.0:  # neither
                break
            if piece is not None:
                score, tokens = path[-back]
                options.append((score + piece, tokens - 1))
        if word[end - 1] not in self.vocabulary:
            size = len(word[end - 1].encode("utf-8", "replace"))
            score, tokens = path[-1]
            options.append((score + size * self.byte_score, tokens - size))
        return max(options)


class Counter:
    """Counts the tokens of texts; a space stands before the first word."""

    def __init__(self, vocabulary: dict[str, float]):
        self.trie = PrefixTrie(vocabulary)
        self.word = Remembered(lambda w: self.trie.count(SPACE + w), MOST_WORDS)

    def counts(self, texts: list[str]) -> np.ndarray:
        # Pieces may hold several spaces, so words with more than one before them are cut apart.
        spaced = [i for i, t in enumerate(texts) if not t or "  " in t or SPACE in t]
        rest = list(texts)
        for i in spaced:
            rest[i] = ""
        table = Words(rest)
        found = table.totals([self.word[w] for w in table.distinct])
        for i in spaced:
            text = texts[i] and SPACE + texts[i].replace(" ", SPACE)
            found[i] = sum(map(self.trie.count, _WORDS(text)))
        return found


@functools.lru_cache(maxsize=2)
def load(model_file: str) -> Counter:
    """The counter of a file, kept between the tasks of one Python worker."""
    return Counter(zipf_vocabulary(model_file))


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_chars, n_tokens) of every row of `docs` (doc_id, text).

    Null texts count as empty and have no tokens. Repeated rows are each returned; an
    empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(model_file)
        for batch in batches:
            counts = np.concatenate([np.zeros(0, np.int64), *(counter.counts(t) for _, t in portions(batch["text"]))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_chars"], pa.array(counts, pa.int64())], names=["doc_id", "n_chars", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    slim = docs.select(F.col("doc_id").cast("long"), F.char_length(text).cast("long").alias("n_chars"), text.alias("text"))
    return slim.mapInArrow(run, "doc_id long, n_chars long, n_tokens long")
