"""Company reports on data completeness and consistency with the index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.functions.sql import literal, quoted
from firmograph.operators.grouping import aggregate
from firmograph.operators.industries import SECTOR
from firmograph.operators.masters import IS_ACTIVE
from firmograph.operators.records import IS_MASTER, get_record_envelopes
from firmograph.session import get_shuffle_partitions
from firmograph.sources.scratch import materialize

# The profile columns that the market summary reads.
MARKET_COLUMNS = (
    "industry_category",
    "reg_prov",
    "corp_status",
    "no_mobile",
    "no_tel",
    "no_email",
    "ltm_post_count",
    "is_abnormally",
    "reg_caption",
    "reg_cap_cur_cn",
)

# If no record in a group has an update time, fall back to record_time (then the creation time).
_LATEST_TIME = "coalesce(max(updated_at), max(record_time))"


def _partial_master_aggregates(lines: DataFrame) -> DataFrame:
    """Pre-aggregate master field ``names`` and timestamps by company and salt bucket (``lane``).

    Names stay in arrays. Salting spreads a company with many distinct arrays across all tasks.
    """
    masters = lines.filter(IS_MASTER).selectExpr(
        "*", "sort_array(map_keys(fields)) AS names"
    )
    return aggregate(
        masters,
        [
            "ent_id",
            f"pmod(hash(names), {get_shuffle_partitions(lines.sparkSession)}) AS lane",
        ],
        names="array_distinct(flatten(collect_set(names)))",
        updated_at="max(updated_at)",
        record_time="max(record_time)",
    )


def count_report(lines: DataFrame) -> DataFrame:
    """Report each company's master field count and child record counts, with latest timestamps."""
    counts = aggregate(
        get_record_envelopes(lines.filter(f"NOT {IS_MASTER}")),
        ["ent_id", "collection"],
        record_count="count(*)",
        newest_time=_LATEST_TIME,
    )
    entries = counts.selectExpr(
        "ent_id", "struct(collection, record_count, newest_time) AS entry"
    )
    partials = _partial_master_aggregates(lines).unionByName(
        entries, allowMissingColumns=True
    )
    # Repartition explicitly: the name arrays compress so well that partitions sized by bytes would
    # hold millions of names each.
    report = aggregate(
        partials.repartition(get_shuffle_partitions(lines.sparkSession), "ent_id"),
        ["ent_id"],
        ent_field_count="size(array_distinct(flatten(collect_list(names))))",
        ent_time=_LATEST_TIME,
        collection_count="1 + int(count(entry))",
        children="sort_array(collect_list(entry))",
        is_company="count(names) > 0",
    )
    return report.filter("is_company").drop("is_company")


def count_matrix(report: DataFrame) -> DataFrame:
    """Pivot ``count_report`` output into ``<collection>`` and ``<collection>_time`` columns.

    Every collection in the report gets both columns. Case-insensitive name collisions are
    resolved by appending underscores.
    """
    report = materialize(report, "count-report")
    collections = report.selectExpr("explode(children.collection)").distinct().collect()
    used_names = {*report.columns, "entries"}
    pivot_exprs = []
    for (collection,) in sorted(collections):
        for field, name in (
            ("record_count", collection),
            ("newest_time", f"{collection}_time"),
        ):
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            pivot_exprs.append(
                f"entries[{literal(collection)}].{field} AS {quoted(name)}"
            )
    keyed = report.selectExpr(
        "*", "map_from_arrays(children.collection, children) AS entries"
    )
    return keyed.selectExpr("* EXCEPT (children, entries)", *pivot_exprs)


def find_orphan_ids(lines: DataFrame) -> DataFrame:
    """Return the ids that have records but no master record. All company jobs drop these ids."""
    entities = aggregate(
        get_record_envelopes(lines, "fields.entName AS ent_name"),
        ["ent_id"],
        ent_name="max(ent_name)",
        record_count="count(*)",
        collections="sort_array(collect_set(collection))",
        last_seen="max(record_time)",
        is_company=f"some({IS_MASTER})",
    )
    return entities.filter("NOT is_company").drop("is_company")


def collection_coverage(lines: DataFrame) -> DataFrame:
    """Report each collection's company coverage, top company by record count and orphan count.

    The first window spans the collections of one company; the second spans all collections.
    """
    counts = aggregate(
        get_record_envelopes(lines), ["ent_id", "collection"], records="count(*)"
    )
    flagged = counts.selectExpr(
        "*", f"some({IS_MASTER}) OVER (PARTITION BY ent_id) AS is_company"
    )
    totals = aggregate(
        flagged,
        ["collection"],
        company_count="count_if(is_company)",
        record_count="sum(IF(is_company, records, 0))",
        orphan_count="sum(IF(is_company, 0, records))",
        top="min(struct(-records AS rank, ent_id)) FILTER (WHERE is_company)",
    )
    return totals.selectExpr(
        "collection",
        "company_count",
        "try_divide(company_count, max(company_count) OVER ()) AS coverage",
        "record_count",
        "orphan_count",
        "coalesce(-top.rank, 0) AS max_records",
        "top.ent_id AS top_ent_id",
    )


def market_summary(profiles: DataFrame) -> DataFrame:
    """Roll up company counts and CNY capital by sector and province, by sector, and overall."""
    with_dimensions = profiles.selectExpr(
        "*",
        f"coalesce({SECTOR}, 'unknown') AS sector",
        "coalesce(reg_prov, 'unknown') AS province",
    )
    measures = (
        "count(*) AS company_count",
        f"count_if({IS_ACTIVE}) AS active_count",
        "count_if(0 IN (no_mobile, no_tel, no_email)) AS reachable_count",
        "count_if(ltm_post_count > 0) AS hiring_count",
        "count_if(is_abnormally = 1) AS abnormal_count",
        "sum(reg_caption) FILTER (WHERE reg_cap_cur_cn = '人民币') AS capital_cny",
    )
    rolled_up = with_dimensions.rollup("sector", "province").agg(*map(F.expr, measures))
    return rolled_up.selectExpr(
        "CASE WHEN sector IS NULL THEN 'total' WHEN province IS NULL THEN 'sector' ELSE 'cell' END "
        "AS level",
        "coalesce(sector, 'all') AS sector",
        "coalesce(province, 'all') AS province",
        "* EXCEPT (sector, province)",
    )


def index_drift(index: DataFrame, masters: DataFrame) -> DataFrame:
    """Reconcile index rows with master records on the master columns, for ids on either side.

    All index rows for an id equal a value if and only if their min and max do, so the index is
    aggregated to one row per id before the join.
    """
    compared_columns = sorted(set(masters.columns) - {"ent_id"})
    min_max_exprs = {
        f"{agg_func}_{name}": f"{agg_func}(struct({name})).{name}"
        for name in compared_columns
        for agg_func in ("min", "max")
    }
    index_stats = aggregate(index, ["ent_id"], index_rows="count(*)", **min_max_exprs)
    diff_exprs = ", ".join(
        f"IF(min_{name} <=> {name} AND max_{name} <=> {name}, NULL, {literal(name)})"
        for name in compared_columns
    )
    joined = index_stats.join(
        masters.selectExpr("*", "true AS has_master"), "ent_id", "full"
    )
    stale_fields = f"IF(has_master AND index_rows > 0, array_compact(array({diff_exprs})), array())"
    return joined.selectExpr("*", f"{stale_fields} AS stale_fields").selectExpr(
        "ent_id",
        "CASE WHEN index_rows IS NULL THEN 'not_indexed' WHEN has_master IS NULL THEN 'no_master' "
        "WHEN size(stale_fields) > 0 THEN 'stale' ELSE 'current' END AS state",
        "coalesce(index_rows, 0) AS index_rows",
        "stale_fields",
    )
