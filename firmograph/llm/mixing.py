"""Mix data sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Every output shard allocates its
slots to sources by multinomial sampling. A source's slots are numbered across all shards, mapped
to its blocks by a pseudorandom permutation that changes every epoch, and joined on the block index.
Planning runs in Spark SQL on word counts alone; text is shuffled only when the blocks are
requested.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmograph.functions.sql import literal
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.session import get_shuffle_partitions
from firmograph.sources.scratch import materialize

_WORD = literal(r"[^\x20\x09-\x0D]+")
_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]
_MIN_LANES, _LANE_DOCUMENTS = 1024, 100_000
_NUM_CELLS = 1024
_SHUFFLE_ROUNDS = 64


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for ``docs``, with their word counts in ``sizes``.

    ``targets`` holds each source's ``source_size`` and ``target``. Each row of ``spans`` maps
    ``words`` words of a document, starting at ``first_word``, to an ``offset`` within a ``slot``
    of a ``shard``.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each document, including repeats."""
        sampled_counts = aggregate(self.spans, _DOCUMENT_KEY, taken="sum(words)")
        doc_stats = join_skewed(self.sizes, sampled_counts, _DOCUMENT_KEY, "left")
        return join_skewed(doc_stats, self.targets, ["source"], "inner").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return each slot's ``text`` and ``doc_ids``, partitioned by shard and in slot order.

        Words are separated by a space, and chunks from different documents by a newline.
        """
        span_expr = "struct(shard, slot, epoch, offset, first_word, words)"
        doc_spans = aggregate(
            self.spans, _DOCUMENT_KEY, spans=f"collect_list({span_expr})"
        )
        texts = self.docs.selectExpr(
            "doc_id", "source", "xxhash64(text) AS text_hash", "text"
        )
        text_expr = (
            "array_join(slice(tokens, int(s.first_word) + 1, int(s.words)), ' ')"
        )
        chunk_expr = (
            f"struct(s.shard, s.slot, s.epoch, s.offset, s.words, {text_expr} AS text)"
        )
        chunks = (
            join_skewed(texts, doc_spans, _DOCUMENT_KEY, "inner")
            .selectExpr(
                "*", f"explode(array(regexp_extract_all(text, {_WORD}, 0))) AS tokens"
            )
            .selectExpr(
                "doc_id", "source", f"inline_outer(transform(spans, s -> {chunk_expr}))"
            )
        )
        # Shards are evenly sized, so round-robin assignment balances the partitions.
        num_partitions = get_shuffle_partitions(self.docs.sparkSession)
        slots = aggregate(
            chunks.selectExpr(
                "*", f"int(shard % {num_partitions}) AS task"
            ).repartitionById(num_partitions, "task"),
            ["task", "shard", "slot", "source", "epoch"],
            pieces="array_distinct(sort_array(collect_list(struct(offset, doc_id, words, text))))",
        )
        return slots.selectExpr(
            "* EXCEPT (task, pieces)",
            "aggregate(pieces.words, 0L, (total, words) -> total + words) AS n_words",
            "pieces.doc_id AS doc_ids",
            r"array_join(pieces.text, '\n') AS text",
        ).sortWithinPartitions("shard", "slot")


def assign_cyclic_weights(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    index_expr = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    weight_expr = f"array({', '.join(map(str, weights))})[{index_expr}]"
    return (
        docs.select("source")
        .distinct()
        .selectExpr("source", f"{weight_expr} AS weight")
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources.

    This is closed-form water-filling. In order of saturation, each source raises the remaining
    words per unit of weight if it is capped and lowers them otherwise, so the maximum of these
    levels determines the allocation.
    """
    source_sizes = aggregate(sizes, ["source"], source_size="sum(size)")
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    valid_weights = aggregate(valid_weights, ["source"], weight="max(double(weight))")
    source_caps = join_skewed(
        source_sizes, valid_weights, ["source"], "left"
    ).selectExpr("*", f"IF(weight IS NULL, 0, {max_epochs} * source_size) AS cap")
    window_prefix = "ORDER BY cap / weight, source ROWS BETWEEN"
    allocated = (
        f"sum(cap) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) - cap"
    )
    remaining_weight = (
        f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    level_expr = (
        f"({fraction}D * sum(source_size) OVER () - ({allocated})) / {remaining_weight}"
    )
    return source_caps.selectExpr("*", f"{level_expr} AS level").selectExpr(
        "source",
        "source_size",
        "least(double(cap), weight * max(level) OVER ()) AS target",
    )


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Compute each included source's word target (``wanted``), ``blocks`` and slot ``quota``."""
    word_targets = targets.selectExpr(
        "source", "source_size", "bigint(round(target)) AS wanted"
    )
    return word_targets.filter("wanted > 0").selectExpr(
        "*",
        f"ceil(source_size / {block_words}) AS blocks",
        f"(wanted DIV source_size) * blocks + ceil(wanted % source_size / {block_words}) AS quota",
    )


def shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample multinomial counts (``drawn``) per ``shard`` and ``source``, weighted by ``quota``.

    Each slot draws a pseudorandom integer that falls in one source's cumulative quota range. Ranges
    are exploded into the bins they overlap, which turns the range lookup into an equi-join.
    """
    num_slots = quotas.selectExpr("coalesce(sum(quota), 0)").first()[0]
    num_shards = max(1, math.ceil(num_slots / shard_blocks))
    bin_size = num_slots // _NUM_CELLS + 1
    ranges = quotas.selectExpr(
        "source", "quota", "sum(quota) OVER (ORDER BY source) AS until"
    )
    bins_expr = (
        f"explode(sequence((until - quota) DIV {bin_size}, (until - 1) DIV {bin_size}))"
    )
    ranges = materialize(
        ranges.selectExpr("*", f"{bins_expr} AS cell"), "ticket-ranges"
    )
    samples = quotas.sparkSession.range(num_slots).selectExpr(
        f"id DIV {max(1, math.ceil(num_slots / num_shards))} AS shard",
        f"pmod(xxhash64(id, {seed}), {max(num_slots, 1)}) AS ticket",
        f"ticket DIV {bin_size} AS cell",
    )
    draws = samples.join(ranges, "cell").filter(
        "ticket >= until - quota AND ticket < until"
    )
    # Guarantee one draw per source so that rare sources are never omitted.
    guaranteed_draws = quotas.selectExpr(
        f"pmod(xxhash64(source, {seed}), {num_shards}) AS shard", "source"
    )
    draws = draws.select("shard", "source").unionByName(guaranteed_draws)
    return aggregate(draws, ["shard", "source"], drawn="count(*)")


def permute_index(index: str, size: str, key: str) -> str:
    """Build a SQL expression that permutes an index in ``0 .. size - 1``, seeded by ``key`` columns.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """
    partner = f"pmod(pmod(xxhash64({key}, step), {size}) - place, {size})"
    should_swap = f"xxhash64({key}, step, greatest(place, {partner})) < 0"
    rounds = f"sequence(1, {_SHUFFLE_ROUNDS})"
    return f"aggregate({rounds}, bigint({index}), (place, step) -> IF({should_swap}, {partner}, place))"


def _assign_slots(
    quotas: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source ``block`` and its ``length`` to every ``slot`` of every ``shard``."""
    counts = shard_counts(quotas, shard_blocks, seed).selectExpr(
        "*",
        "sum(drawn) OVER (PARTITION BY source ORDER BY shard) AS so_far",
        "sum(drawn) OVER (PARTITION BY source) AS in_all",
    )
    # Scale counts to the quota so sampling affects where a source's slots go but not their total.
    ranges = join_skewed(counts, quotas, ["source"], "inner").selectExpr(
        "*",
        "floor((so_far - drawn) / in_all * quota) AS first_turn",
        "floor(so_far / in_all * quota) - 1 AS last_turn",
    )
    source_slots = (
        ranges.filter("first_turn <= last_turn")
        .repartition("shard")
        .selectExpr("*", "explode(sequence(first_turn, last_turn)) AS turn")
        .selectExpr("*", "turn DIV blocks AS epoch", "turn % blocks AS index")
    )
    # A source's trailing partial block is not permuted, so every slot's word offset is known.
    num_full = f"source_size DIV {block_words}"
    block_expr = f"IF(index < {num_full}, {permute_index('index', num_full, f'source, epoch, {seed}')}, index)"
    remaining_words = (
        f"least(source_size, wanted - epoch * source_size) - index * {block_words}"
    )
    window_spec = (
        f"PARTITION BY shard ORDER BY xxhash64(source, turn, {seed}), source, turn"
    )
    return source_slots.selectExpr(
        "shard",
        f"row_number() OVER ({window_spec}) - 1 AS slot",
        "source",
        "epoch",
        f"{block_expr} AS block",
        f"least({block_words}, {remaining_words}) AS length",
    )


def _pack_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return each document's ``start`` offset in its source, one row per ``block`` it overlaps.

    Prefix sums are computed per hash bucket (``lane``) and then offset, so no single task has to
    process an entire source.
    """
    num_buckets = max(_MIN_LANES, sizes.count() // _LANE_DOCUMENTS)
    bucket_expr = f"pmod(xxhash64(doc_id, text_hash, {seed}), {num_buckets}) AS lane"
    bucketed = sizes.filter("size > 0").selectExpr("*", bucket_expr)
    bucket_offsets = aggregate(
        bucketed, ["source", "lane"], words="sum(size)"
    ).selectExpr(
        "source",
        "lane",
        "sum(words) OVER (PARTITION BY source ORDER BY lane) - words AS shift",
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY source, lane ORDER BY doc_id, text_hash) - size"
    )
    local_offsets = bucketed.selectExpr("*", f"{offset_expr} AS within_lane")
    blocks_expr = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    return (
        join_skewed(local_offsets, bucket_offsets, ["source", "lane"], "inner")
        .selectExpr(*_DOCUMENT_KEY, "size", "shift + within_lane AS start")
        .selectExpr("*", f"explode({blocks_expr}) AS block")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the words in ``docs``, by the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times the source's size, and no word is sampled more
    than ``max_epochs`` times; the excess is redistributed to the other sources by weight. Every
    source contributes its target, rounded to a whole word. Slots hold ``block_words`` words, except
    for a source's last slot in each epoch, and a shard has about ``shard_blocks`` slots. The result
    is deterministic for the same rows and ``seed``, regardless of row order.

    Words are split on ASCII whitespace; null and blank texts contribute nothing. A null source is
    treated like any other. A source without a positive weight gets a target of 0, and one with
    multiple weights uses the maximum. Rows are deduplicated on ``doc_id``, ``source`` and ``text``;
    other rows with null or duplicate ids remain separate documents. Empty input gives an empty mix.
    """
    size_expr = f"bigint(regexp_count(coalesce(text, ''), {_WORD})) AS size"
    word_counts = docs.selectExpr(
        "doc_id", "source", "xxhash64(text) AS text_hash", size_expr
    )
    sizes = materialize(word_counts.distinct(), "sizes")
    targets = materialize(
        _compute_targets(sizes, weights, fraction, max_epochs), "targets"
    )
    # Hint a sort-merge join: the planner underestimates the exploded slots and would broadcast them.
    slots = _assign_slots(
        _compute_quotas(targets, block_words), block_words, shard_blocks, seed
    ).hint("merge")

    doc_slots = join_skewed(
        _pack_into_blocks(sizes, block_words, seed), slots, ["source", "block"], "inner"
    )
    spans = doc_slots.selectExpr(
        "*",
        f"block * {block_words} AS block_start",
        "greatest(start, block_start) AS begin",
    ).selectExpr(
        "shard",
        "slot",
        "epoch",
        "begin - block_start AS offset",
        *_DOCUMENT_KEY,
        "begin - start AS first_word",
        "least(start + size, block_start + length) - begin AS words",
    )
    return MixPlan(docs, sizes, targets, spans.filter("words > 0"))
