"""Company similarity tests against a brute-force reference implementation."""

import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from firmograph.queries import companies
from tests.building import table
from tests.comparing import assert_same_rows, parametrize_queries, collect_rows
from tests.test_components import compute_reference_components


@cache
def counted(text: str | None) -> Counter:
    return Counter(
        c for c in text or "" if "一" <= c <= "龥" and c.encode("gb2312", "ignore")
    )


def cosine_similarity(left_text: str | None, right_text: str | None) -> float:
    left = counted(left_text)
    right = counted(right_text)
    dot = sum(left[c] * right[c] for c in left.keys() & right.keys())
    return dot and dot / math.sqrt(
        math.prod(sum(n * n for n in c.values()) for c in (left, right))
    )


def generate_candidate_pairs(rows: list[dict], bucket_size: int = 10_000):
    sector_sizes = Counter(row["sector"] for row in rows)
    buckets = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["ent_id"]):
        id_hash = int(hashlib.md5(row["ent_id"].encode()).hexdigest()[:8], 16)
        buckets[
            row["sector"],
            id_hash % math.ceil(sector_sizes[row["sector"]] / bucket_size),
        ].append(row)
    for members in buckets.values():
        yield from itertools.combinations(members, 2)


def compute_reference_rankings(pairs: list[dict], limit: int = 300) -> list[dict]:
    neighbours_by_id = defaultdict(list)
    for pair in pairs:
        neighbours_by_id[pair["ent_id"]].append((-pair["score"], pair["other_id"]))
        neighbours_by_id[pair["other_id"]].append((-pair["score"], pair["ent_id"]))
    return [
        {
            "ent_id": ent_id,
            "other_id": other_id,
            "score": -neg_score,
            "neighbour_rank": rank,
        }
        for ent_id, neighbours in neighbours_by_id.items()
        for rank, (neg_score, other_id) in enumerate(sorted(neighbours)[:limit], 1)
    ]


def compute_reference_similar_pairs(
    rows: list[dict], threshold: float, bucket_size: int = 10_000
) -> list[dict]:
    return [
        {
            "ent_id": left["ent_id"],
            "other_id": right["ent_id"],
            "sector": left["sector"],
            "cosine": similarity,
        }
        for left, right in generate_candidate_pairs(rows, bucket_size)
        if round(
            similarity := cosine_similarity(left["op_scope"], right["op_scope"]), 9
        )
        > threshold
    ]


def compute_reference_clusters(rows: list[dict], pairs: list[dict]) -> list[dict]:
    edges = [(pair["ent_id"], pair["other_id"]) for pair in pairs]
    components = compute_reference_components(edges)
    degrees = Counter(itertools.chain(*edges))
    return [
        {
            "ent_id": ent_id,
            "cluster_id": min(component),
            "cluster_size": len(component),
            "link_count": degrees[ent_id],
        }
        for ent_id in (row["ent_id"] for row in rows)
        for component in [components.get(ent_id, {ent_id})]
    ]


def compute_reference_nearest_nodes(
    scopes: dict[str, str], nodes: list[dict]
) -> list[dict]:
    nearest = []
    for ent_id, scope in scopes.items():
        best_node = max(
            nodes,
            key=lambda n: (
                round(cosine_similarity(scope, n["node_name"]), 9),
                -n["node_ord"],
            ),
        )
        best_match = {name: best_node[name] for name in ("node_id", "node_name")}
        best_match["similarity"] = cosine_similarity(scope, best_node["node_name"])
        nearest.append(
            {"ent_id": ent_id}
            | (best_match if best_match["similarity"] else dict.fromkeys(best_match))
        )
    return nearest


@parametrize_queries(companies.nearest_industry)
def test_nearest_industry_matches_reference_on_sample_tables(result, sql):
    scopes = {
        row["ent_id"]: row["op_scope"]
        for row in sql.rows("master_typed")
        if row["op_scope"]
    }
    nodes = collect_rows(
        sql.connection.sql("SELECT * FROM industry_tree").to_arrow_table()
    )
    assert_same_rows(result, compute_reference_nearest_nodes(scopes, nodes))
