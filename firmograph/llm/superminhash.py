"""Per-task routines for near-duplicate detection: shingle sets, signatures and similarity links."""

from typing import NamedTuple

import numpy as np

from firmograph.llm.texts import (
    sizes_to_bounds,
    hash_words,
    mix64,
    hash_multipliers,
    segment_ids,
)

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 40

# A shingle hash, the id of the set containing it, and whether it was already counted as shared.
SHINGLE_ENTRY_DTYPE = np.dtype(
    [("shingle", np.uint64), ("holder", np.int64), ("counted", bool)]
)


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingle hashes in one flat array, with offsets in ``bounds``."""

    shingles: np.ndarray
    bounds: np.ndarray


def _normalize_char(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def build_shingle_sets(texts: list[str], width: int) -> ShingleSets:
    """Hash each text's ``width``-word shingles to 64 bits. A shorter text is a single shingle."""
    hashes, bounds = hash_words(texts, _normalize_char)
    word_counts = np.diff(bounds)
    shingle_bounds = sizes_to_bounds(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    text_ids = segment_ids(shingle_bounds)
    starts = np.arange(shingle_bounds[-1]) + (bounds - shingle_bounds)[text_ids]
    shingles = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(hash_multipliers(width)):
        shingles += (
            hashes.take(starts + offset, mode="clip")
            * (factor * (offset < word_counts))[text_ids]
        )

    for start, end in zip(shingle_bounds[:-1].tolist(), shingle_bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return ShingleSets(shingles[is_first], sizes_to_bounds(is_first)[shingle_bounds])


def compute_fingerprints(sets: ShingleSets) -> np.ndarray:
    """Fingerprint each set with two 64-bit hash sums, used to identify identical sets."""
    hash_sums = []
    for salt in hash_multipliers(2, stream=1):
        prefix_sums = np.cumsum(np.insert(mix64(sets.shingles + salt), 0, 0))
        hash_sums.append(np.diff(prefix_sums[sets.bounds]))
    return np.stack(hash_sums).view(np.int64)


def compute_signatures(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute each set's SuperMinHash signature (Ertl, 2017). ``size`` must be at most 256.

    Each element generates its own permutation of the positions and a candidate value ``rank +
    random fraction`` for the position at each rank. Each position keeps the minimum. An element
    that is low in one position is therefore high in the others, giving lower variance than MinHash.
    A set stops early once all its positions are filled, since later ranks cannot lower them.
    """
    signatures = np.full((len(sets.bounds) - 1, size), _UNSET)
    elements = sets.shingles
    set_ids = segment_ids(sets.bounds)
    for rank, salt in enumerate(hash_multipliers(size, stream=2)):
        if not len(elements):
            break
        random_bits = mix64(elements + salt)
        swap_offset = (random_bits >> _FRACTION_BITS) * (size - rank) >> (
            64 - _FRACTION_BITS
        )
        position = swap_index = rank + swap_offset.astype(np.intp)
        if rank:
            # One step of a Fisher-Yates shuffle for every element.
            position = permutations[row_offsets + swap_index]
            permutations[row_offsets + swap_index] = permutations[row_offsets + rank]
        candidates = (rank << _FRACTION_BITS) | (
            random_bits & ((1 << _FRACTION_BITS) - 1)
        )
        np.minimum.at(signatures.ravel(), set_ids * size + position, candidates)

        is_active = (signatures.max(axis=1) == _UNSET)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if rank:
            row_offsets = row_offsets[is_active]
        else:
            # Large sets finish after the first rank, so only small sets need stored permutations.
            permutations = np.tile(np.arange(size, dtype=np.uint8), len(elements))
            row_offsets = np.arange(len(elements)) * size
            permutations[row_offsets + swap_index[is_active]] = 0
    return signatures


def compute_band_keys(sets: ShingleSets, bands: int, rows: int) -> np.ndarray:
    """Compute an LSH key per set and band by hashing the band's ``rows`` signature positions."""
    hashed = mix64(
        compute_signatures(sets, bands * rows)
        + hash_multipliers(bands * rows, stream=3)
    )
    return hashed.reshape(-1, bands, rows).sum(axis=2).view(np.int64)


def find_spanning_links(
    sets: ShingleSets, labels: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Return spanning forest edges linking sets with Jaccard similarity of at least ``percent``.

    Sets with equal component ``labels`` are already connected. Components are traversed one at a
    time and compared only with unvisited sets, so a large group of duplicates takes a single pass.
    """
    sizes = np.diff(sets.bounds)
    set_ids = segment_ids(sets.bounds)
    _, shingle_ids, doc_freqs = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    set_ids = set_ids[is_shared]
    shared = np.bincount(set_ids, minlength=len(sizes))
    bounds = sizes_to_bounds(shared)
    unvisited = (shared > 0) & (100 * shared >= percent * sizes)

    links = []
    stack = []
    in_current = np.zeros(len(doc_freqs), bool)
    pending_shingles = shingle_ids
    pending_sets = set_ids

    def visit_component(set_id: int) -> None:
        members = np.flatnonzero(unvisited & (labels == labels[set_id]))
        unvisited[members] = False
        stack.extend(members)

    while unvisited.any():
        if not stack:
            visit_component(unvisited.argmax())
        current = stack.pop()
        is_pending = unvisited[pending_sets]
        pending_shingles = pending_shingles[is_pending]
        pending_sets = pending_sets[is_pending]
        current_shingles = shingle_ids[bounds[current] : bounds[current + 1]]
        in_current[current_shingles] = True
        overlap = np.bincount(
            pending_sets[in_current[pending_shingles]], minlength=len(sizes)
        )
        in_current[current_shingles] = False
        for other in np.flatnonzero(
            100 * overlap >= percent * (sizes + sizes[current] - overlap)
        ):
            if unvisited[other]:
                links.append((current, other))
                visit_component(other)
    return links


def count_shared_shingles(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate entries by shingle and count the newly shared shingles per ``holder``.

    ``entries`` has dtype ``SHINGLE_ENTRY_DTYPE``. The reduced entries can be combined with others
    and counted again. A holder's summed counts are then an upper bound on the number of shingles
    it shares with other holders.
    """
    entries = entries[
        np.lexsort((~entries["counted"], entries["holder"], entries["shingle"]))
    ]
    is_first = np.ones(len(entries), bool)
    is_new_holder = np.zeros(len(entries), bool)
    is_first[1:] = entries["shingle"][1:] != entries["shingle"][:-1]
    is_new_holder[1:] = (entries["holder"][1:] != entries["holder"][:-1]) & ~is_first[
        1:
    ]
    group_ids = np.cumsum(is_first) - 1
    reduced = entries[is_first]
    reduced["counted"] = np.bincount(group_ids, is_new_holder | entries["counted"]) > 0
    newly_shared = (
        (is_first | is_new_holder) & reduced["counted"][group_ids] & ~entries["counted"]
    )
    return reduced, *np.unique(entries["holder"][newly_shared], return_counts=True)
