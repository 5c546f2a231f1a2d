"""The industry dictionary, and the classification of companies in it."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from firmograph.functions.text import split_on_any, trimmed
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed, with_lookup_matches
from firmograph.sources.scratch import materialize

# The punctuation that separates the phrases of a business scope.
PHRASE_SEPARATORS = ",，;；、。:：（）^#"

SECTOR = "substring_index(industry_category, ',', 1)"


class IndustryNameLookup(NamedTuple):
    """A table of each name in the dictionary, ``probe``, and the first node of it, ``hit``."""

    table: DataFrame


def _resolve_ancestors(nodes: DataFrame) -> DataFrame:
    """Follow ``parent_id``, which names a shorter id, and add each node's ``root_id`` and ``path``.

    Ids get shorter with every step, so there are fewer steps than there are id lengths.
    """
    levels = nodes.selectExpr("size(collect_set(length(node_id)))").first()[0]
    parents = nodes.selectExpr(
        "node_id AS next_id", "parent_id AS after_next_id", "node_name AS next_name"
    )
    chains = nodes.selectExpr(
        "*", "node_id AS root_id", "node_name AS path", "parent_id AS next_id"
    )
    for _ in range(levels - 1):
        chains = chains.join(parents, "next_id", "left").selectExpr(
            *nodes.columns,
            "IF(next_name IS NULL, root_id, next_id) AS root_id",
            "concat_ws(',', next_name, path) AS path",
            "after_next_id AS next_id",
        )
    return chains.drop("next_id")


def with_paths(tree: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``path``, the comma-separated names from the root down to each node.

    A parent that is unknown, or whose id is not shorter, ends the chain; so rings do no harm.
    """
    parent = "IF(length(parent_id) < length(node_id), parent_id, NULL) AS parent_id"
    return _resolve_ancestors(
        tree.selectExpr("node_id", "node_ord", "node_name", parent)
    )


def build_prefix_tree(tree: DataFrame, root_length: int = 2) -> DataFrame:
    """The hierarchy that the ids spell out: a child's id is its parent's plus one character.

    Nodes that no unbroken chain of prefixes connects to a root are left out.
    """
    parent = (
        f"IF(length(node_id) > {root_length}, left(node_id, length(node_id) - 1), NULL)"
    )
    nodes = tree.selectExpr("node_id", "node_name", f"{parent} AS parent_id")
    children = aggregate(nodes, ["parent_id AS node_id"], child_count="count(*)")
    reachable = _resolve_ancestors(nodes).filter(f"length(root_id) = {root_length}")
    return reachable.join(children, "node_id", "left").selectExpr(
        "node_id",
        "parent_id AS prefix_parent",
        f"length(node_id) - {root_length} + 1 AS depth",
        "path",
        "coalesce(child_count, 0) AS child_count",
    )


def industry_names(tree: DataFrame) -> IndustryNameLookup:
    """Prepare the dictionary for ``with_industry``, which a job can do while it reads the feed."""
    named = with_paths(tree).filter("node_name != ''")
    names = aggregate(
        named, ["node_name AS probe"], hit="min(struct(node_ord, node_id, path))"
    )
    # Stored, the names have a known size, so the phrases need not be shuffled to meet them.
    return IndustryNameLookup(materialize(names, "industry-names"))


def with_industry(
    masters: DataFrame, tree: DataFrame | IndustryNameLookup
) -> DataFrame:
    """Classify masters by their ``category``, else by the first phrase of ``op_scope`` that fits.

    A text fits a node whose name it equals once trimmed; of equally named nodes the first in the
    dictionary wins. Adds ``node_id``, its path as ``industry_category``, and ``matched_by``.
    """
    names = (
        tree if isinstance(tree, IndustryNameLookup) else industry_names(tree)
    ).table
    declared = masters.selectExpr("*", f"{trimmed('category')} AS probe")
    declared = join_skewed(
        declared, names.toDF("probe", "by_category"), ["probe"], "left"
    )
    phrases = split_on_any("IF(by_category IS NULL, op_scope, NULL)", PHRASE_SEPARATORS)
    probes = f"transform({phrases}, phrase -> {trimmed('phrase')})"
    best = "coalesce(by_category, get(matches, 0).hit)"
    return with_lookup_matches(
        declared.drop("probe"), ["ent_id"], probes, names
    ).selectExpr(
        "* EXCEPT (by_category, matches)",
        f"{best}.node_id AS node_id",
        f"{best}.path AS industry_category",
        "CASE WHEN by_category IS NOT NULL THEN 'category' "
        "WHEN size(matches) > 0 THEN 'scope' END AS matched_by",
    )
