"""Near-duplicate detection: SuperMinHash signatures, LSH banding, verification and union-find.

1. Compute every document's band keys in a single pass. Documents with identical shingle sets are
   linked immediately, and only one representative is processed further.
2. Select the most central document of each bucket with two or more documents as its leader, and
   group buckets by leader. Each text is then shuffled to a few tasks rather than once per band.
3. Verify candidates on their full shingle sets in tiles of bounded size, each emitting no more
   links than it has documents. Most groups fit in one tile; oversized groups are split into
   several, with the leader replicated to each.
4. Resolve the remaining cross-tile pairs exactly. Shared shingle counts prune documents that only
   share a passage, and the rest are compared with their entire group, tile by tile.

No join enumerates document pairs. Links are merged into components by distributed union-find.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from firmograph.llm.bloom import build_bloom_filter, may_hold
from firmograph.llm.rows import pack_rows, unpack_rows
from firmograph.llm.superminhash import (
    SHINGLE_ENTRY_DTYPE,
    ShingleSets,
    compute_band_keys,
    count_shared_shingles,
    compute_fingerprints,
    build_shingle_sets,
    find_spanning_links,
)
from firmograph.llm.texts import sizes_to_bounds, apply_text_udf, iter_text_batches
from firmograph.operators.components import connected_components
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.session import get_shuffle_partitions
from firmograph.sources.scratch import materialize

_SET_KEY = ["n_shingles", "high", "low"]

# Fixed per-document cost added to the shingle count; bounds the number of documents in a tile.
_DOCUMENT_WEIGHT = 1024

# A row holds either a component's shared shingle count or entries for a hash partition (``shelf``).
_SHINGLE_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(["leader", "component", "shared", "shelf"], pa.int64())
    | {"held": pa.binary()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least
    ``percent``. They are compared if they match in any of ``bands`` bands of ``rows`` signature
    positions. With the defaults, the false negative rate is about five in a million at the
    threshold and under one in ten billion at 85%. ``tile_weight`` limits the work per task and does
    not affect the result.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    tile_weight: int = 1 << 18

    def __post_init__(self):
        if not (
            self.width > 0
            and 0 < self.percent <= 100
            and 0 < self.bands * self.rows <= 256
        ):
            raise ValueError(
                f"{self} is out of range; a signature has at most 256 positions"
            )


def _compute_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, shingle set size and fingerprint, and LSH ``buckets``."""

    def compute_batch_signatures(texts: list[str]) -> pa.Array:
        sets = build_shingle_sets(texts, likeness.width)
        keys = compute_band_keys(sets, likeness.bands, likeness.rows).ravel()
        buckets = pa.FixedSizeListArray.from_arrays(keys, likeness.bands).cast(
            pa.list_(pa.int64())
        )
        columns = [np.diff(sets.bounds), *compute_fingerprints(sets), buckets]
        return pa.StructArray.from_arrays(columns, [*_SET_KEY, "buckets"])

    signature = apply_text_udf(
        compute_batch_signatures,
        "n_shingles long, high long, low long, buckets array<long>",
    )
    signatures = docs.select("doc_id", signature.alias("signature"))
    return materialize(
        signatures.selectExpr("bigint(doc_id) AS doc_id", "signature.*"), "signatures"
    )


def _build_candidate_groups(
    distinct_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return one row per ``leader`` and candidate, with the number of ``tiles`` the group needs."""
    banded = distinct_sets.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets = aggregate(banded, ["bucket"], population="count(*)").where(
        "population > 1"
    )
    shared_buckets = materialize(shared_buckets, "shared-buckets")
    banded = banded.where(
        may_hold(build_bloom_filter(shared_buckets, "bucket"), "bucket")
    )
    members = join_skewed(banded, shared_buckets, ["bucket"], "inner").selectExpr(
        "* EXCEPT (population)",
        "sum(population) OVER (PARTITION BY doc_id) AS centrality",
    )
    members = materialize(members, "bucket-members")

    leaders = aggregate(
        members, ["bucket"], leader="min(struct(-centrality, doc_id)).doc_id"
    )
    groups = join_skewed(members, leaders, ["bucket"], "inner")
    groups = groups.select("leader", "doc_id", "n_shingles").distinct()
    tile_counts = aggregate(
        groups, ["leader"], tiles=_required_tile_count("true", likeness)
    )
    return materialize(join_skewed(groups, tile_counts, ["leader"], "inner"), "groups")


def _required_tile_count(members: str, likeness: SimilarityConfig) -> str:
    total_weight = f"sum(IF({members}, n_shingles + {_DOCUMENT_WEIGHT}, 0))"
    return f"least(ceil({total_weight} / {likeness.tile_weight}), count_if({members}))"


def _get_candidate_texts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the candidates' texts, using a Bloom filter to drop other rows before the shuffle."""
    ids = groups.select("doc_id")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    prefiltered = texts.where(
        may_hold(build_bloom_filter(ids, "xxhash64(doc_id)"), "xxhash64(doc_id)")
    )
    return materialize(
        prefiltered.join(ids.distinct(), "doc_id", "left_semi").distinct(), "candidates"
    )


def _verified_links(
    placed: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified links between different ``component`` values per ``leader`` and ``tile``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        chunks = [
            build_shingle_sets(chunk, likeness.width)
            for chunk in iter_text_batches(tile["text"])
        ]
        sizes = np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
        sets = ShingleSets(
            np.concatenate([chunk.shingles for chunk in chunks]), sizes_to_bounds(sizes)
        )
        links = find_spanning_links(
            sets, tile["component"].to_numpy(), likeness.percent
        )
        id_pairs = tile["doc_id"].to_numpy()[np.array(links, int).reshape(-1, 2)]
        return pa.table({"one": id_pairs[:, 0], "other": id_pairs[:, 1]})

    # Hint a sort-merge join: the planner cannot see the tile fan-out and might broadcast this side.
    tiles = (
        placed["leader", "tile", "doc_id", "component"]
        .hint("merge")
        .join(texts, "doc_id")
    )
    links = tiles.groupBy("leader", "tile").applyInArrow(
        verify_tile, "one long, other long"
    )
    return materialize(links, "links")


def _build_count_batch(leader: int, **columns: object) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    data = {"leader": np.full(num_rows, leader)} | columns
    arrays = [
        data.get(field.name, pa.nulls(num_rows, field.type))
        for field in _SHINGLE_COUNT_SCHEMA
    ]
    return pa.record_batch(arrays, _SHINGLE_COUNT_SCHEMA)


def _shingle_count_batches(
    leader: int, shelves: int, sets: ShingleSets, holders: np.ndarray
) -> list[pa.RecordBatch]:
    """Return partial shared shingle counts, and one entry per shingle grouped by hash partition."""
    entries = np.zeros(len(sets.shingles), SHINGLE_ENTRY_DTYPE)
    entries["shingle"], entries["holder"] = sets.shingles, np.repeat(
        holders, np.diff(sets.bounds)
    )
    entries, components, counts = count_shared_shingles(entries)
    partition_ids, starts = np.unique(
        (entries["shingle"] >> 32) * shelves >> 32, return_index=True
    )
    blocks = [block.tobytes() for block in np.split(entries, starts)[1:]]
    return [
        _build_count_batch(leader, component=components, shared=counts),
        _build_count_batch(leader, shelf=partition_ids.view(np.int64), held=blocks),
    ]


def _shared_shingle_bounds(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute an upper bound on the shingles each component shares with others in its group.

    Map-side aggregation collapses a shingle repeated in adjacent rows into a single entry. Entries
    are then shuffled in blocks to hash partitions of bounded size (``shelves``), where the
    remaining overlap is counted.
    """

    def count_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders, starts = np.unique(batch["leader"].to_numpy(), return_index=True)
            for leader, start, end in zip(leaders, starts, [*starts[1:], len(batch)]):
                shelves = batch["shelves"][start].as_py()
                for chunk in iter_text_batches(batch["text"][start:end]):
                    holders = batch["component"][start : start + len(chunk)].to_numpy()
                    sets = build_shingle_sets(chunk, likeness.width)
                    yield from _shingle_count_batches(leader, shelves, sets, holders)
                    start += len(chunk)

    def count_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = np.zeros(0, SHINGLE_ENTRY_DTYPE)
        for batch in batches:
            incoming = np.frombuffer(
                b"".join(batch["held"].to_pylist()), SHINGLE_ENTRY_DTYPE
            )
            entries, components, counts = count_shared_shingles(
                np.concatenate([entries, incoming])
            )
            yield _build_count_batch(
                batch["leader"][0].as_py(), component=components, shared=counts
            )

    sort_keys = ("leader", "component", "doc_id")
    schema = from_arrow_schema(_SHINGLE_COUNT_SCHEMA)
    df = members.join(texts, "doc_id").selectExpr(
        *sort_keys, "ceil(tiles / 4) AS shelves", "text"
    )
    partials = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_keys
    )
    partials = partials.sortWithinPartitions(*sort_keys).mapInArrow(
        count_map_side, schema
    )
    partials = materialize(partials, "crowd-shingles")
    grouped_entries = partials.where("held IS NOT NULL").groupBy("leader", "shelf")
    counts = partials.where("held IS NULL").union(
        grouped_entries.applyInArrow(count_reduce_side, schema)
    )
    return aggregate(counts, ["leader", "component"], shared="sum(shared)")


def _find_cross_tile_links(
    oversized_groups: DataFrame,
    links: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Find links that may have been missed when oversized groups were split into tiles.

    A document is unresolved (``is_open``) if it is not yet connected to its leader and its
    component shares enough shingles with the rest of the group to form a link. Unresolved documents
    are compared with their entire group.
    """
    components = connected_components(links).selectExpr("node AS doc_id", "component")
    members = oversized_groups.join(components, "doc_id", "left").selectExpr(
        "leader",
        "doc_id",
        "n_shingles",
        "tiles",
        "coalesce(component, doc_id) AS component",
    )
    group_status = aggregate(
        members,
        ["leader"],
        main="min(component) FILTER (WHERE doc_id = leader)",
        is_split="min(component) < max(component)",
    )
    members = join_skewed(members, group_status.where("is_split"), ["leader"], "inner")
    members = materialize(members, "crowds")

    overlap_bounds = _shared_shingle_bounds(members, texts, likeness)
    is_unresolved = f"component != main AND 100 * coalesce(shared, 0) >= {likeness.percent} * n_shingles"
    members = join_skewed(members, overlap_bounds, ["leader", "component"], "left")
    members = materialize(
        members.selectExpr("*", f"{is_unresolved} AS is_open"), "open-documents"
    )
    partition_counts = aggregate(
        members,
        ["leader"],
        opened=_required_tile_count("is_open", likeness),
        closed=_required_tile_count("NOT is_open", likeness),
    )
    partition_expr = "IF(is_open, pmod(xxhash64(doc_id), opened), opened + pmod(xxhash64(doc_id), closed))"
    tile_assignments = (
        join_skewed(members, partition_counts.where("opened > 0"), ["leader"], "inner")
        .selectExpr("*", f"{partition_expr} AS part")
        .selectExpr(
            "*", "explode(sequence(0, opened + IF(is_open, closed, 0) - 1)) AS met"
        )
        .selectExpr(
            "*", "least(part, met) * (opened + closed) + greatest(part, met) AS tile"
        )
    )
    return _verified_links(tile_assignments, texts, likeness)


def _find_components(
    docs: DataFrame, signatures: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that is linked to another document."""
    valid_df = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicate_sets = aggregate(
        valid_df, _SET_KEY, original="min(doc_id)", copies="count(*)"
    ).where("copies > 1")
    with_originals = join_skewed(
        valid_df, materialize(duplicate_sets, "copied-sets"), _SET_KEY, "left"
    )
    exact_links = with_originals.where("doc_id != original").select(
        "doc_id", "original"
    )

    groups = _build_candidate_groups(
        with_originals.where("original IS NULL OR doc_id = original"), likeness
    )
    texts = _get_candidate_texts(groups, docs)
    tiles_expr = "IF(doc_id = leader, sequence(0, tiles - 1), array(pmod(xxhash64(doc_id), tiles)))"
    tile_assignments = groups.selectExpr(
        "*", "doc_id AS component", f"explode({tiles_expr}) AS tile"
    )
    links = _verified_links(tile_assignments, texts, likeness)
    oversized_groups = groups.where("tiles > 1")
    if not oversized_groups.isEmpty():
        links = links.union(
            _find_cross_tile_links(oversized_groups, links, texts, likeness)
        )
    components = connected_components(links.union(exact_links))
    return components.selectExpr("node AS doc_id", "component AS component_id")


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Each component is
    identified by its smallest id, which is the document that is kept. A text with fewer words than
    the shingle width forms a single shingle. Null and blank texts have none and are never linked.

    Rows with the same ``doc_id`` are treated as one document, linked through any of its texts. Rows
    with a null ``doc_id`` are never linked, have no component, and are kept. Empty input gives an
    empty result.
    """
    signatures = _compute_signatures(docs, likeness)
    return signatures.join(
        _find_components(docs, signatures, likeness), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` unchanged, deduplicating non-null ids."""
    labels = near_duplicate_groups(docs, likeness).where("doc_id IS NOT NULL")
    duplicates = aggregate(labels, ["doc_id", "kept"], n="count(*)").where(
        "n > 1 OR NOT kept"
    )
    duplicates = materialize(duplicates, "duplicates")
    rows = pack_rows(docs, "doc_id")
    duplicate_id_rows = rows.join(duplicates.where("kept"), "doc_id", "left_semi")
    deduplicated = aggregate(
        duplicate_id_rows, ["doc_id"], row="min_by(row, xxhash64(to_json(row)))"
    )
    return unpack_rows(
        rows.join(duplicates, "doc_id", "left_anti").unionByName(deduplicated)
    )
