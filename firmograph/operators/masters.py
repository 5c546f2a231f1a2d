"""Build each company's master record by merging its registry records field by field.

Each field takes its value from the latest record that has it, ordered by record time, document id,
then the value itself. A blank in a newer record never overwrites an older value. The merge is a
regular aggregate, so it supports map-side partial aggregation and its result can be merged again.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from firmograph.functions.dates import utc_time
from firmograph.functions.numbers import parse_decimal, integer, number
from firmograph.functions.sql import literal, is_in, quoted, snake_case, codegen_barrier
from firmograph.operators.columns import with_pushdown_barrier
from firmograph.operators.grouping import aggregate, last_non_null
from firmograph.operators.records import IS_MASTER
from firmograph.session import get_shuffle_partitions

RECENCY_ORDER = ("record_time", "doc_id")

# RECENCY_ORDER encoded as a sortable string whose only space is its terminator. Prefixing values
# with it lets max() find the latest, which is far cheaper than comparing structs for dozens of fields.
_VERSION_PREFIX = (
    "concat(coalesce(string(unix_seconds(record_time) + 10000000000), '0'), "
    "coalesce(hex(doc_id), ''), ' ')"
)
_STRIP_VERSION = "substr({0}, instr({0}, ' ') + 1)".format
UNVERSIONED_TEXTS = f"transform(stamped, text -> {_STRIP_VERSION('text')}) AS texts"

# Report columns derived from a ``latest_masters`` row.
MASTER_SUMMARY = (
    "loads[0] AS first_load",
    "load_date AS last_load",
    "size(loads) AS load_count",
    f"{_STRIP_VERSION('stamped.entName')} AS ent_name",
    f"{_STRIP_VERSION('stamped.corpStatusString')} AS corp_status_string",
    f"{_STRIP_VERSION('stamped.opScope')} AS op_scope",
    "size(stamped) AS field_count",
)

# Business registry fields included in a profile.
REGISTRY_FIELDS = tuple("""
    uniscId entName corpStatus corpStatusString entType entTypeString entTypeCN estDate apprDate
    regState regStateCN regOrgCn regOrg regCapCurCN regCaption regCap regNo taxNo groupNo nodeNum
    legalName opFrom opTo opScope dom industryPhy industryCo eGrpShform eGrpName ePubGroup
    entTypeForAnnualReport entTypeForQuery linkmanName linkmanCerNo linkmanPhone preEntType
    employeesMin employeesMax regCity regProv regDistrict annualTurnoverMin annualTurnoverMax
    compForm compFormCN busExceptCount illCount notFound historyName pripid products desc category
    location createdAt updatedAt checkedAt
    """.split())

# An overlay updates registry fields and crawl metadata, except the name, industryCo and timestamps.
_OVERLAY_EXCLUDED_FIELDS = (
    "entName",
    "industryCo",
    "createdAt",
    "updatedAt",
    "checkedAt",
)
OVERLAY_FIELDS = (
    *(name for name in REGISTRY_FIELDS if name not in _OVERLAY_EXCLUDED_FIELDS),
    "domain",
    "source",
    "sourceUrl",
    "spider",
)

# Status codes: existing, in business, revoked, deregistered, moved in, moved out, suspended,
# in liquidation. Revoked and deregistered companies are inactive.
STATUS_CODES = ("存续", "在业", "吊销", "注销", "迁入", "迁出", "停业", "清算")
IS_ACTIVE = f"NOT coalesce({is_in('corp_status', ('吊销', '注销'))}, false)"


def _parse_status_code(text: str) -> str:
    return f"IF({is_in(f'left({text}, 2)', STATUS_CODES)}, left({text}, 2), NULL)"


def _parse_point(geo_json: str) -> str:
    """Parse ``[longitude, latitude]`` if the first two coordinates are numbers or numeric strings."""
    coordinates = (
        f"slice(from_json({geo_json}, 'coordinates array<string>').coordinates, 1, 2)"
    )
    numbers = f"array_compact(transform({coordinates}, axis -> {number('axis')}))"
    return f"get(filter(array({numbers}), point -> size(point) = 2), 0)"


def _parse_date(text: str) -> str:
    return f"try_cast({text} AS DATE)"


_CONVERSIONS = {
    "corpStatusString": _parse_status_code,
    "estDate": _parse_date,
    "apprDate": _parse_date,
    "regCaption": lambda text: parse_decimal(text, 18, 2),
    "employeesMin": integer,
    "employeesMax": integer,
    "location": _parse_point,
    "createdAt": utc_time,
    "updatedAt": utc_time,
    "checkedAt": utc_time,
}
_COLUMN_RENAMES = {
    "corpStatusString": "corp_status",
    "corpStatus": "corp_status_number",
}

# Maps each typed master column to its source field.
MASTER_COLUMNS = {
    _COLUMN_RENAMES.get(name, snake_case(name)): name for name in REGISTRY_FIELDS
}


def _cast_column(column: str, text: str) -> str:
    """Cast after merging, so that an invalid latest value yields null rather than an older value."""
    return f"{_CONVERSIONS.get(MASTER_COLUMNS[column], str)(text)} AS {quoted(column)}"


def build_versioned_masters(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each company's latest column values, version-prefixed, in the ``stamped`` array."""
    lookups = ", ".join(f"fields[{literal(MASTER_COLUMNS[name])}]" for name in columns)
    masters = lines.filter(IS_MASTER).selectExpr(
        "ent_id",
        f"{codegen_barrier(_VERSION_PREFIX)} AS stamp",
        f"CAST(array({lookups}) AS ARRAY<STRING>) AS picked",
    )
    versioned_values = (
        "transform(picked, text -> IF(text IS NULL, NULL, concat(stamp, text)))"
    )
    # Project first so that the merge sorts only the selected values rather than all fields.
    return merge_versioned_masters(
        with_pushdown_barrier(masters, stamped=versioned_values), columns
    )


def merge_versioned_masters(masters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge ``build_versioned_masters`` rows per company, as if built from a single batch."""
    latest_exprs = (f"max(stamped[{i}])" for i in range(len(columns)))
    return aggregate(masters, ["ent_id"], stamped=f"array({', '.join(latest_exprs)})")


def typed_column_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Map each typed master column to the expression that reads it from the ``texts`` array."""
    return {name: _cast_column(name, f"texts[{i}]") for i, name in enumerate(columns)}


def merge_master_texts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge each company's values into one ``texts`` array, which is cheap to carry through joins."""
    return build_versioned_masters(lines, columns).selectExpr(
        "ent_id", UNVERSIONED_TEXTS
    )


def typed_masters(
    lines: DataFrame, columns: Iterable[str] = MASTER_COLUMNS
) -> DataFrame:
    """Return one row per ``ent_id`` with the given ``MASTER_COLUMNS``, null if missing or invalid."""
    columns = list(columns)
    return merge_master_texts(lines, columns).selectExpr(
        "ent_id", *typed_column_exprs(columns).values()
    )


def build_master_fields(lines: DataFrame) -> DataFrame:
    """Merge all crawled master fields in long format: one ``field_name`` and ``field_value`` per row."""
    # A plain explode would add an empty-map filter, which would clean every line two more times.
    values = lines.filter(IS_MASTER).selectExpr(
        "ent_id", *RECENCY_ORDER, "explode_outer(fields) AS (field_name, field_value)"
    )
    latest_value = last_non_null("field_value", RECENCY_ORDER)
    return aggregate(values, ["ent_id", "field_name"], field_value=latest_value)


def pivot_master_fields(
    fields: DataFrame, columns: Iterable[str] = MASTER_COLUMNS
) -> DataFrame:
    """Pivot ``build_master_fields`` output into the rows that ``typed_masters`` returns."""
    pivot_exprs = {
        column: f"max(IF(field_name = {literal(MASTER_COLUMNS[column])}, field_value, NULL))"
        for column in columns
    }
    masters = aggregate(fields, ["ent_id"], **pivot_exprs)
    return masters.selectExpr(
        "ent_id", *(_cast_column(column, quoted(column)) for column in pivot_exprs)
    )


def _merge_field_maps(maps_expr: str) -> str:
    """Merge an array of versioned field maps into one map, keeping each field's latest value."""
    merge_lambda = (
        "(merged, part) -> map_zip_with(merged, part, (name, a, b) -> greatest(a, b))"
    )
    return f"aggregate({maps_expr}, CAST(map() AS MAP<STRING, STRING>), {merge_lambda})"


def build_masters_by_load(lines: DataFrame) -> DataFrame:
    """Build one master per company and load, using only that load's lines.

    The output has the schema of ``latest_masters``, which can merge it further. Lines are shuffled
    on a salted key before their fields are exploded, so a skewed company is spread across all tasks
    and produces at most one partial result per salt bucket (``lane``).
    """
    num_buckets = get_shuffle_partitions(lines.sparkSession)
    keys = ["ent_id", "load_date"]
    masters = lines.filter(IS_MASTER).selectExpr(*keys, "fields", *RECENCY_ORDER)
    masters = masters.selectExpr("*", f"spark_partition_id() % {num_buckets} AS lane")
    values = (
        masters.repartition(num_buckets, *keys, "lane")
        .selectExpr("*", f"{_VERSION_PREFIX} AS stamp")
        .selectExpr(*keys, "lane", "stamp", "explode_outer(fields) AS (name, text)")
    )
    latest = aggregate(values, [*keys, "lane", "name"], text="max(concat(stamp, text))")
    field_map = "map_from_entries(collect_list(struct(name, text)))"
    partials = aggregate(latest, [*keys, "lane"], part=field_map).repartition("ent_id")
    grouped = aggregate(partials, keys, parts="collect_list(part)")
    versioned_fields = (
        f"map_from_entries(sort_array(map_entries({_merge_field_maps('parts')})))"
    )
    return grouped.selectExpr(
        *keys, f"{versioned_fields} AS stamped", "array(load_date) AS loads"
    )


def latest_masters(masters: DataFrame, *also_by: str) -> DataFrame:
    """Return each company's master for its latest ``load_date``, with all load dates in ``loads``.

    ``stamped`` holds version-prefixed values, so parts of a load that arrived separately merge as
    if they had arrived together. The input has one row per company, load and part.
    """
    grouped = aggregate(
        masters,
        ["ent_id", *also_by],
        load_date="max(load_date)",
        parts="collect_list(struct(load_date, stamped))",
        loads="sort_array(array_distinct(flatten(collect_list(loads))))",
    )
    latest_parts = "filter(parts, part -> part.load_date = load_date).stamped"
    merged = _merge_field_maps(latest_parts)
    return grouped.selectExpr(
        "ent_id", *also_by, "load_date", f"{merged} AS stamped", "loads"
    )


def overlay_masters(
    existing: DataFrame,
    updates: DataFrame,
    overlay_fields: Iterable[str] = OVERLAY_FIELDS,
) -> DataFrame:
    """Upsert new ``build_master_fields`` rows into existing ones, recording each value's ``origin``.

    For existing companies, only ``overlay_fields`` are updated, regardless of record time, and no
    field is removed. New companies are inserted with all their fields.
    """
    columns = ("ent_id", "field_name", "field_value")
    combined = existing.selectExpr(*columns, "false AS is_new").union(
        updates.selectExpr(*columns, "true")
    )
    # Field rows compress so well that partitions sized by bytes would hold millions of them.
    combined = combined.repartition(
        get_shuffle_partitions(existing.sparkSession), "ent_id"
    )
    # Each window partition holds the fields of a company's two masters, not its records. The window
    # ordering matches the grouping keys, so a task sorts and buffers the fields only once.
    is_applicable = (
        f"NOT is_new OR {is_in('field_name', overlay_fields)} OR every(is_new) OVER (PARTITION BY "
        "ent_id ORDER BY field_name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    candidates = combined.selectExpr("*", f"{is_applicable} AS applies").filter(
        "applies"
    )
    return aggregate(
        candidates,
        ["ent_id", "field_name"],
        field_value="max_by(field_value, is_new)",
        origin="IF(some(is_new), 'new', 'old')",
    )
