"""Detect benchmark passages in training data with spaced seeds, tolerating word substitutions.

A mask selects a subset of the words starting at a position, and the hash of those words is a
seed. Document seeds are joined with benchmark seeds. Each seed carries its context words, so hits
can be verified without joining back to the text: the corpus is scanned once, and its text is
never shuffled.

Words are case-folded runs of letters, digits and combining marks. Each ideograph or kana is
treated as a separate word.
"""

import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from firmograph.llm.bloom import build_bloom_filter, probe_bloom_filter
from firmograph.llm.rows import pack_rows, unpack_rows
from firmograph.llm.texts import (
    WordHashes,
    hash_words,
    hash_multipliers,
    iter_text_batches,
)
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.sources.scratch import materialize

_IDEOGRAPHS_AND_KANA = range(0x3040, 0xA000)
_DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash) AS key"

# A seed is a hot key if it occurs in more than this many distinct benchmark contexts.
_HOT_SEED_THRESHOLD = 16
_EXTENDED_SEED_HASHES = "array_compact(transform(around, (word, i) -> IF(word = 0, NULL, xxhash64(seed, i, word))))"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed scheme defining an overlap as at least ``matches`` of ``window`` aligned words matching.

    To guarantee that no overlap is missed, every combination of substituted positions must leave
    at least one of the ``masks`` able to match. Masks that do not satisfy this are rejected.
    """

    masks: tuple[str, ...] = (
        "111111",
        "11110011",
        "101010111",
        "1101001011",
        "110010001011",
    )
    window: int = 13
    matches: int = 10

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.window - self.matches
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask finds a passage whose words {mismatches} are replaced"
                )
        if self.lead + self.window > 63:
            raise ValueError("the words around a seed must number at most 63")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed in a window containing it."""
        return self.window - min(map(len, self.masks))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _normalize_char(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character) if is_word_char else 0


def _seed_columns(
    words: WordHashes,
    mask_index: int,
    scheme: SpacedSeeds,
    bloom_cells: np.ndarray | None,
) -> tuple[np.ndarray, dict]:
    """Return the text indices and columns of one mask's seeds, optionally Bloom-filtered."""
    mask = scheme.masks[mask_index]
    hashes = words.hashes
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for offset, multiplier in zip(
        _mask_offsets(mask), hash_multipliers(len(mask), mask_index)
    ):
        seeds += hashes[offset : offset + len(seeds)] * multiplier
    seeds = seeds.view(np.int64)

    positions = (
        np.arange(len(seeds))
        if bloom_cells is None
        else probe_bloom_filter(bloom_cells, seeds)
    )
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    within_text = positions + len(mask) <= words.bounds[text_indices + 1]
    positions = positions[within_text]
    text_indices = text_indices[within_text]
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]

    # Context word hashes are forced to be odd, reserving 0 for positions outside the text.
    context_positions = positions[:, None] + np.arange(-scheme.lead, scheme.window)
    context = hashes.take(context_positions, mode="clip").astype(np.int32) | 1
    context[
        (context_positions < text_starts[:, None])
        | (context_positions >= text_ends[:, None])
    ] = 0
    context_lists = pa.FixedSizeListArray.from_arrays(context.ravel(), context.shape[1])
    return text_indices, {
        "seed": seeds[positions],
        "origin": positions - text_starts - scheme.lead,
        "words": text_ends - text_starts,
        "around": context_lists.cast(pa.list_(pa.int32())),
    }


def _extract_seeds(
    keyed_texts: DataFrame, scheme: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Emit one row per ``seed``, with its context (``around``) starting at word ``origin``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_cells = bloom_filter.value if bloom_filter else None
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                casefolded = [text.casefold() for text in texts]
                words = hash_words(casefolded, _normalize_char, _IDEOGRAPHS_AND_KANA)
                for mask_index in range(len(scheme.masks)):
                    text_indices, columns = _seed_columns(
                        words, mask_index, scheme, bloom_cells
                    )
                    if len(text_indices):
                        yield pa.record_batch(
                            {
                                "key": batch["key"].take(row_offset + text_indices),
                                **columns,
                            }
                        )
                row_offset += len(texts)

    key_type = keyed_texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, seed bigint, origin bigint, words bigint, around array<int>"
    )
    return keyed_texts.mapInArrow(extract, schema)


def _verify_hits(hits: DataFrame, scheme: SpacedSeeds) -> DataFrame:
    """Return the ``position`` of each matching word in hit windows that meet the match threshold."""
    context_size = scheme.lead + scheme.window
    match_bits_expr = " + ".join(
        f"IF(around[{i}] = item_around[{i}] AND around[{i}] != 0, {1 << i}L, 0L)"
        for i in range(context_size)
    )
    window_masks = (
        ((1 << scheme.window) - 1) << start for start in range(scheme.lead + 1)
    )
    verified_bits_expr = " | ".join(
        f"IF(bit_count(equal & {mask}L) >= needed, equal & {mask}L, 0L)"
        for mask in window_masks
    )
    offsets_expr = (
        f"filter(sequence(0, {context_size - 1}), i -> getbit(verified, i) = 1)"
    )
    return (
        hits.selectExpr(
            "key", "item_id", "origin", "needed", f"{match_bits_expr} AS equal"
        )
        .selectExpr("*", f"{verified_bits_expr} AS verified")
        .selectExpr("*", f"explode_outer({offsets_expr}) AS offset")
        .filter("offset IS NOT NULL")
        .selectExpr("key", "item_id", "origin + offset AS position")
    )


def _expand_probes(benchmark_seeds: DataFrame, hot_seeds: DataFrame) -> DataFrame:
    """Expand benchmark seeds to one row per ``probe``, the join key used to match documents.

    A phrase shared by many items would join each of them to every document containing it. To limit
    this fan-out, a hot seed only matches together with one of its rarer context words. No overlap
    is lost: of ``needed`` matching words, at least one is outside the ``needed - 1`` most frequent.
    If that word is also frequent, the phrase is long enough to be an overlap, and the seed itself
    is used as the probe.
    """
    probes = benchmark_seeds.join(hot_seeds, "seed").selectExpr(
        "*", f"explode({_EXTENDED_SEED_HASHES}) AS probe"
    )
    probe_counts = join_skewed(
        probes, aggregate(probes, ["probe"], uses="count(*)"), ["probe"], "inner"
    )
    ranked_expr = "sort_array(collect_list(struct(uses, probe)), false)"
    rare_probes_expr = "slice(ranked.probe, int(needed), size(ranked))"
    probes_expr = f"IF(get(ranked, int(needed) - 1).uses > {_HOT_SEED_THRESHOLD}, array(seed), {rare_probes_expr})"
    hot_seed_probes = aggregate(
        probe_counts, benchmark_seeds.columns, ranked=ranked_expr
    ).selectExpr(*benchmark_seeds.columns, f"explode({probes_expr}) AS probe")
    regular_probes = benchmark_seeds.join(hot_seeds, "seed", "left_anti").selectExpr(
        "*", "seed AS probe"
    )
    return materialize(regular_probes.unionByName(hot_seed_probes), "benchmark-probes")


def find_seed_hits(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds
) -> DataFrame:
    """Return candidate hits with their document (``around``) and item (``item_around``) context."""
    benchmark_seeds = _extract_seeds(
        benchmark.selectExpr("item_id AS key", "string(text) AS text"), scheme
    )
    # Deduplicate phrases repeated within or across items so they do not become hot keys.
    dedup_keys = ["seed", "around", f"least(words, {scheme.matches}) AS needed"]
    benchmark_seeds = materialize(
        aggregate(benchmark_seeds, dedup_keys, item_id="min(key)"), "benchmark-seeds"
    )
    hot_seeds = aggregate(benchmark_seeds, ["seed"], surroundings="count(*)").filter(
        f"surroundings > {_HOT_SEED_THRESHOLD}"
    )
    hot_seeds = materialize(hot_seeds, "crowded-seeds")

    keyed_docs = docs.selectExpr(_DOCUMENT_KEY, "string(text) AS text")
    doc_seeds = _extract_seeds(
        keyed_docs, scheme, build_bloom_filter(benchmark_seeds, "seed")
    )
    if hot_seeds.isEmpty():
        return doc_seeds.join(
            benchmark_seeds.withColumnRenamed("around", "item_around"), "seed"
        )
    probes_expr = (
        f"array(seed) || IF(surroundings IS NULL, array(), {_EXTENDED_SEED_HASHES})"
    )
    doc_probes = doc_seeds.join(hot_seeds, "seed", "left").selectExpr(
        "*", f"explode({probes_expr}) AS probe"
    )
    benchmark_probes = _expand_probes(benchmark_seeds, hot_seeds).withColumnRenamed(
        "around", "item_around"
    )
    return doc_probes.join(benchmark_probes, ["seed", "probe"])


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds
) -> DataFrame:
    hits = find_seed_hits(docs, benchmark, scheme)
    matched_words = aggregate(
        _verify_hits(hits, scheme), ["key", "position"], item_id="min(item_id)"
    )
    overlaps = aggregate(
        matched_words,
        ["key"],
        matched_words="count(*)",
        first_word="min(position)",
        last_word="max(position)",
        item_id="min(item_id)",
    )
    return materialize(overlaps, "overlaps")


def with_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap the benchmark (``item_id``, ``text``) as ``contaminated``.

    ``matched_words`` counts the document's words that match an item within an overlap.
    ``first_word`` and ``last_word`` are the zero-based positions of the first and last match, and
    ``item_id`` is the smallest overlapping item ID. The last three are null for clean documents.

    Items with fewer than ``scheme.matches`` words must match in full. Items shorter than every
    mask are ignored, as they are too short to distinguish from ordinary prose. Null and empty
    texts are clean, as are all documents if the benchmark is empty. Each row is evaluated on its
    own full text, even if its ``doc_id`` is null or duplicated. Existing columns are preserved
    unless an output column has the same name.
    """
    joined_docs = pack_rows(docs, _DOCUMENT_KEY).join(
        _find_overlaps(docs, benchmark, scheme), "key", "left"
    )
    return unpack_rows(
        joined_docs,
        contaminated="matched_words IS NOT NULL",
        matched_words="coalesce(matched_words, 0)",
        first_word="first_word",
        last_word="last_word",
        item_id="item_id",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``with_overlaps`` would flag, leaving the rest unchanged."""
    overlaps = _find_overlaps(docs, benchmark, scheme)
    return unpack_rows(
        pack_rows(docs, _DOCUMENT_KEY).join(overlaps, "key", "left_anti")
    )
