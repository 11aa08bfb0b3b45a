"""The words of many texts at once, each distinct word seen once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXTS_AT_ONCE = 1_500
BYTES_AT_ONCE = 12 << 20


class Words:
    """Texts cut at single spaces: `distinct` words, their `places` in order, and each text's `bounds`."""

    def __init__(self, texts: list[str]):
        pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = pieces.flatten().dictionary_encode()
        self.distinct: list[str] = coded.dictionary.to_pylist()
        self.places = coded.indices.to_numpy()
        self.bounds = pieces.offsets.to_numpy()

    def totals(self, numbers: list[int]) -> np.ndarray:
        """The sum over each text's words of the numbers given for the distinct words."""
        sums = np.concatenate(([0], np.cumsum(np.array(numbers, np.int64)[self.places])))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def ids(self, codes: list[bytes]) -> list[np.ndarray]:
        """Each text's token ids, from those of the distinct words (little-endian, 32 bits)."""
        ends = np.cumsum(np.fromiter(map(len, codes), np.int64, len(codes)) // 4)
        table = pa.LargeListArray.from_arrays(np.concatenate(([0], ends)), np.frombuffer(b"".join(codes), "<u4"))
        found = table.take(pa.array(self.places))
        at = found.offsets.to_numpy()[self.bounds]
        values = found.values.to_numpy()
        return [values[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def portions(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column, null as empty, in runs of bounded number and size.

    Memory that Arrow no longer uses goes back to the system after each run.
    """
    start, size, held = 0, 0, []
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if held and (len(held) >= TEXTS_AT_ONCE or size + len(text) > BYTES_AT_ONCE):
            yield start, held
            start, size, held = i, 0, []
            pa.default_memory_pool().release_unused()
        held.append(text)
        size += len(text)
    if held:
        yield start, held
