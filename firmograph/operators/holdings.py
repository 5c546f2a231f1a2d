"""Derive corporate groups from the branches and investments that companies report."""

from pyspark.sql import DataFrame

from firmograph.operators.components import with_components
from firmograph.operators.grouping import aggregate
from firmograph.operators.joins import join_skewed
from firmograph.operators.masters import typed_masters
from firmograph.operators.records import filter_collections, filter_by_companies
from firmograph.sources.scratch import materialize


def build_holding_links(lines: DataFrame, masters: DataFrame) -> DataFrame:
    """Build distinct ``holder`` to ``held`` links by resolving reported company names to ids.

    A name shared by several companies is ambiguous and produces no link.
    """
    name_lookup = aggregate(
        masters.filter("ent_name IS NOT NULL"),
        ["ent_name"],
        held="min(ent_id)",
        bearers="count(*)",
    )
    investments = filter_collections(lines, ["ent_invest_company"]).selectExpr(
        "ent_id", "fields.brunch AS ent_name"
    )
    resolved = join_skewed(
        investments.distinct(), name_lookup.filter("bearers = 1"), ["ent_name"], "inner"
    )
    links = filter_by_companies(resolved, masters).filter("ent_id != held")
    return links.selectExpr("ent_id AS holder", "held")


def find_corporate_groups(lines: DataFrame) -> DataFrame:
    """Find each company's connected component in the holdings graph and count its direct links."""
    masters = materialize(typed_masters(lines, ["ent_name"]), "names")
    links = materialize(build_holding_links(lines, masters), "links")
    endpoints = links.selectExpr(
        "stack(2, holder, true, held, false) AS (ent_id, holds)"
    )
    degrees = aggregate(
        endpoints, ["ent_id"], holdings="count_if(holds)", holders="count_if(NOT holds)"
    )
    return with_components(
        masters.join(degrees, "ent_id", "left"), links, "group"
    ).selectExpr(
        "ent_id",
        "group_id",
        "group_size",
        "coalesce(holdings, 0) AS holding_count",
        "coalesce(holders, 0) AS holder_count",
    )
