"""Texts as flat arrays of characters and word hashes, for the inside of Arrow tasks.

A task works through its batch in slices of bounded size. Only a single text that is longer than a
slice needs more memory, about 40 bytes for each of its characters.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BATCH_CHARS = 1 << 18
MAX_BATCH_TEXTS = 1024

# Maps a character to a positive code, or to 0 if it separates words, as a space must.
CharNormalizer = Callable[[str], int]


class WordHashes(NamedTuple):
    """The hashes of the words of several texts; text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def iter_text_batches(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """All the texts in order, a few at a time. Null is empty, and broken UTF-8 is replaced."""
    pending, size = [], 0
    for raw in texts.cast(pa.large_binary()):
        pending.append((raw.as_py() or b"").decode(errors="replace"))
        size += len(pending[-1])
        if size >= MAX_BATCH_CHARS or len(pending) == MAX_BATCH_TEXTS:
            yield pending
            pending, size = [], 0
    if pending:
        yield pending


def apply_text_udf(
    compute: Callable[[list[str]], pa.Array], result_type: str
) -> Column:
    """The column that ``compute`` derives from the column ``text``, slice by slice."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(part) for part in iter_text_batches(texts)])

    # Marked like this, the function is not copied into a filter on its result and run twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.col("text").cast("string")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_multipliers(count: int, stream: int = 0) -> np.ndarray:
    """Fixed odd numbers that combine several hashes into one that depends on their order."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + (stream << 32)) | 1


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where runs of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def encode_characters(
    texts: list[str], fold: CharNormalizer
) -> tuple[np.ndarray, np.ndarray]:
    """The folded codes of all texts and their bounds, with a 0 before each and two at the end."""
    joined = " ".join(["", *texts, " "])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    present = np.flatnonzero(np.bincount(points))
    table = np.zeros(present[-1] + 1, np.uint32)
    table[present] = [fold(chr(point)) for point in present]
    return table[points], sizes_to_bounds([len(text) + 1 for text in texts])


def hash_words(
    texts: list[str], fold: CharNormalizer, alone: range = range(0)
) -> WordHashes:
    """A 64-bit hash of each run of non-zero codes. A code in ``alone`` is a word by itself."""
    codes, bounds = encode_characters(texts, fold)
    inside = codes != 0
    joins = (
        inside & ((codes < alone.start) | (codes >= alone.stop)) if alone else inside
    )
    continued = joins[1:] & joins[:-1]
    starts = np.flatnonzero(inside[1:] & ~continued) + 1
    lengths = np.flatnonzero(inside[:-1] & ~continued) + 1 - starts

    # A word's hash is the sum of one random number for each character and its place in the word.
    firsts = sizes_to_bounds(lengths)
    placed = np.arange(firsts[-1])
    placed -= np.repeat(firsts[:-1], lengths)
    placed <<= 21
    placed |= codes[inside]
    hashes = np.add.reduceat(mix64(placed.view(np.uint64)), firsts[:-1])
    return WordHashes(mix64(hashes), np.searchsorted(starts, bounds))
