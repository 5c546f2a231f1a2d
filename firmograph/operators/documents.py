"""Build search index documents from records and company profiles."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from firmograph.functions.json_text import parse_json_records
from firmograph.functions.numbers import integer, number
from firmograph.functions.sql import (
    camel_case,
    literal,
    map_lookup,
    is_in,
    quoted,
    snake_case,
)
from firmograph.functions.text import join_non_null, remove_substrings
from firmograph.operators.grouping import with_position
from firmograph.operators.joins import with_lookup_matches
from firmograph.operators.org_types import get_top_priority_rules
from firmograph.operators.records import (
    MASTER_COLLECTION,
    get_company_ids,
    get_referenced_fields,
    filter_collections,
    filter_by_companies,
    get_record_envelopes,
)

# Tender categories: construction, public procurement, land, drugs, state assets, mining;
# followed by the fallback category.
TENDER_CLASSES = ("工程建设", "政府采购", "土地", "药品采购", "国有产权", "矿业")
OTHER_TENDERS = "其他"

# Home page features and their labels, in output order.
PAGE_FEATURES = {
    "mUser": "注册登录",
    "mEnglish": "英文版本",
    "m400": "400电话",
    "mCase": "案例",
    "mApps": "app下载",
    "mJionus": "加入我们",
    "mProducts": "产品介绍",
    "mMerchants": "招商信息",
    "mSolution": "解决方案",
}

# For contact types 1 to 6: the search field that lists the sources, and the display label.
CONTACT_TYPES = {
    1: ("mobileSrc", "手机"),
    2: ("telSrc", "固话"),
    3: ("emailSrc", "邮箱"),
    4: ("qqSrc", "QQ"),
    5: ("wxSrc", "微信"),
    6: ("faxSrc", "传真"),
}

# The annual report, the only contact source listed without a category prefix.
UNQUALIFIED_SOURCE = "年报"


def _map_fields(*names: str, **aliases: str) -> dict[str, str]:
    sources = dict(zip(names, names)) | aliases
    return {name: f"fields.{source}" for name, source in sources.items()}


def _cast_date_field(field: str) -> str:
    return f"try_cast(fields.{field} AS DATE)"


_TENDER_CLASS = (
    f"CASE WHEN {is_in('fields.category', TENDER_CLASSES)} THEN fields.category "
    f"WHEN fields.category IS NOT NULL THEN {literal(OTHER_TENDERS)} END"
)
_FEATURE_LABELS = ", ".join(
    f"IF(fields.{name} = '1', {literal(label)}, NULL)"
    for name, label in PAGE_FEATURES.items()
)

# Field mappings by collection: document field name to SQL expression.
REGISTRY_DOCUMENTS = {
    "ent_a_taxpayer": _map_fields(taxAYear="year"),
    "ent_abnormal_opt": _map_fields("speCauseCN", "abntime", "remDate"),
    "ent_cert": _map_fields("certType", "certNo", "pubDate", "expireDate"),
    "ent_court_notice": {
        "caseDesc": remove_substrings("fields.caseDesc", "\\r\\n", "\r", "\n", " ")
    },
    "ent_funding_event": _map_fields("stag", "pubDate"),
    "ent_licence": _map_fields("licAnth", "licNameCN"),
    "ent_punishment": _map_fields("issueDate", "illegalType"),
}
CATALOG_DOCUMENTS = {
    "ent_brand": _map_fields(brandName="name"),
    "ent_copyrights": _map_fields(crName="name"),
    "ent_ecommerce": _map_fields("entName", "shopName", "shopRate", "itemCategories"),
    "ent_goods": _map_fields("goodsName"),
    "ent_new_media": _map_fields(mediaTitle="name"),
    "ent_news": _map_fields(newsTitles="title"),
    "ent_patent": _map_fields(patentName="name"),
    "ent_trademark": _map_fields("propertyEndDate", tmName="name"),
}
TEXT_DOCUMENTS = REGISTRY_DOCUMENTS | CATALOG_DOCUMENTS
TYPED_DOCUMENTS = {
    "ent_apps": {
        **_map_fields(appNames="appName", summary="appDesc"),
        **_map_fields("appCategory", "appStores"),
        "appUpgradeTime": _cast_date_field("appUpgradeTime"),
        "appFraction": number("fields.appFraction"),
        "appDownloadCount": integer("fields.appDownloadCount"),
    },
    "ent_software": {
        **_map_fields(appNames="name", summary="summary"),
        "appUpgradeTime": _cast_date_field("pubDate"),
    },
    "ent_bids": {
        **_map_fields("entName", "regProv", "regCity", "regDistrict", "pName"),
        "pubTime": _cast_date_field("pubTime"),
        **_map_fields("agentName", "category", "sourceUrl"),
        "bidsCategory": _TENDER_CLASS,
    },
    "ent_recruit": {
        **_map_fields(recruitTitle="title"),
        "jobDesc": remove_substrings("fields.jobDesc", "\n,", "\n", " "),
        **_map_fields("salary", "salaryFrom", "salaryTo", "address", "city"),
        **_map_fields(province="prov", postType="category", welfare="welfare"),
        "rdate": _cast_date_field("rdate"),
    },
    "ent_website": {
        **_map_fields("domainTitle", ipAddress="ip"),
        **_map_fields(
            "soWeight", "baiduIndex", "soIndex", "domainDesc", "domainKeyword"
        ),
        "indexLayout": join_non_null(f"array({_FEATURE_LABELS})"),
    },
}
CONTACTS_COLLECTION = "ent_contacts"

# The ordered JSON fields of each child index, and the SQL types of the numeric fields.
_CONTACT_SCHEMA = {
    CONTACTS_COLLECTION: (
        "content",
        "contactType",
        "sourceField",
        "sources",
        "displayName",
    )
}
CHILD_DOCUMENT_FIELDS = {
    name: ("docId", "entId", *fields)
    for name, fields in (TEXT_DOCUMENTS | TYPED_DOCUMENTS | _CONTACT_SCHEMA).items()
}
NUMERIC_FIELD_TYPES = {
    "appFraction": "DOUBLE",
    "appDownloadCount": "INT",
    "contactType": "INT",
}

# Child record fields required to build search documents, by collection.
DOCUMENT_FIELDS = {CONTACTS_COLLECTION: {"content", "type", "source"}} | {
    name: get_referenced_fields(*field_exprs.values())
    for name, field_exprs in (TEXT_DOCUMENTS | TYPED_DOCUMENTS).items()
}


def document_fields(collections: Iterable[str]) -> str:
    """Return SQL for a ``TEXT_DOCUMENTS`` record's non-null name/value pairs, sorted by name."""

    def build_entries_expr(collection: str) -> str:
        pairs = (
            f"named_struct('name', {literal(name)}, 'value', {expr})"
            for name, expr in sorted(TEXT_DOCUMENTS[collection].items())
        )
        return f"array({', '.join(pairs)})"

    entries_expr = map_lookup(
        "collection", {name: build_entries_expr(name) for name in collections}
    )
    return f"filter({entries_expr}, field -> field.value IS NOT NULL)"


def text_documents(lines: DataFrame, collections: Iterable[str]) -> DataFrame:
    """Build a document per company record of the given ``TEXT_DOCUMENTS``, as a field array."""
    collections = list(collections)
    fields_expr = f"{document_fields(collections)} AS fields"
    records = get_record_envelopes(filter_collections(lines, collections), fields_expr)
    return filter_by_companies(records, get_company_ids(lines)).selectExpr(
        "collection AS index_name", "doc_id", "ent_id", "fields"
    )


def typed_documents(lines: DataFrame, *collections: str) -> DataFrame:
    """Build a document per company record of the given ``TYPED_DOCUMENTS``, as typed columns."""
    columns: dict[str, dict[str, str]] = {}
    for collection in collections:
        for name, expr in TYPED_DOCUMENTS[collection].items():
            columns.setdefault(snake_case(name), {})[collection] = expr
    select_exprs = (
        f"{map_lookup('collection', exprs)} AS {name}"
        for name, exprs in columns.items()
    )
    records = get_record_envelopes(
        filter_collections(lines, collections), *select_exprs
    )
    return filter_by_companies(records, get_company_ids(lines)).selectExpr(
        "collection AS index_name", "doc_id", "ent_id", *columns
    )


def contact_documents(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a document per company contact, with its classified sources and a numbered label.

    Contacts are numbered from 0 within each company, ordered deterministically by their values.
    """
    return _numbered_contacts(lines, rules, get_company_ids(lines))


def _filter_by_owners(df: DataFrame, owners: DataFrame | None) -> DataFrame:
    return df if owners is None else filter_by_companies(df, owners)


def _numbered_contacts(
    lines: DataFrame, rules: DataFrame, owners: DataFrame | None
) -> DataFrame:
    is_known_type = is_in("fields.type", map(str, CONTACT_TYPES))
    contacts = filter_collections(lines, [CONTACTS_COLLECTION]).selectExpr(
        "ent_id",
        "record_id",
        "doc_id",
        "fields.content AS content",
        f"IF({is_known_type}, try_cast(fields.type AS INT), NULL) AS contact_type",
        f"IF({is_known_type}, {parse_json_records('fields.source', 'name string')}.name, NULL) AS sites",
    )
    site_lookup = get_top_priority_rules(rules, "source_site").selectExpr(
        "needle AS probe",
        f"IF(needle = {literal(UNQUALIFIED_SOURCE)}, needle, concat(rule.rule_label, '-', needle)) AS hit",
    )
    classified = with_lookup_matches(
        contacts, ["ent_id", "record_id"], "sites", site_lookup
    ).selectExpr(
        "* EXCEPT (sites, matches)", f"{join_non_null('matches.hit', '#')} AS sources"
    )
    order_by = ["doc_id", "contact_type", "content", "sources", "record_id"]
    numbered = with_position(_filter_by_owners(classified, owners), "ent_id", order_by)
    source_field, label = (
        f"elt(contact_type, {', '.join(map(literal, names))})"
        for names in zip(*CONTACT_TYPES.values())
    )
    return numbered.selectExpr(
        "doc_id",
        "ent_id",
        "content",
        "contact_type",
        f"{source_field} AS source_field",
        "sources",
        f"concat({label}, string(position)) AS display_name",
    )


def json_object_expr(field_exprs: dict[str, str]) -> str:
    """Return SQL that serializes the given fields as a JSON object, omitting nulls."""
    struct_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in field_exprs.items()
    )
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true', 'timeZone', 'UTC'))"


def build_profile_documents(profiles: DataFrame) -> DataFrame:
    """Build the company index rows: ``index_name`` and the JSON ``document``."""
    column_exprs = {
        name: f"nullif({quoted(name)}, '')" if dtype == "string" else quoted(name)
        for name, dtype in profiles.dtypes
    }
    column_exprs["salary_avg"] = "round(salary_avg, 2)"
    document_expr = json_object_expr(
        {camel_case(name): expr for name, expr in column_exprs.items()}
    )
    return profiles.selectExpr(
        f"{literal(MASTER_COLLECTION)} index_name", f"{document_expr} document"
    )


def child_documents(
    lines: DataFrame, rules: DataFrame, owners: DataFrame | None = None
) -> DataFrame:
    """Build the child index rows: ``index_name``, ``ent_id``, ``doc_id`` and the JSON ``document``.

    Returns one row per record, limited to the companies in ``owners`` if given. Collections without
    a field mapping in this module are not indexed.
    """
    mappings = TEXT_DOCUMENTS | TYPED_DOCUMENTS
    id_fields = {"docId": "doc_id", "entId": "ent_id"}
    json_exprs = {
        name: json_object_expr(id_fields | fields) for name, fields in mappings.items()
    }
    document_expr = f"{map_lookup('collection', json_exprs)} AS document"
    records = _filter_by_owners(
        get_record_envelopes(filter_collections(lines, mappings), document_expr), owners
    )
    contact_expr = json_object_expr(
        {name: snake_case(name) for name in CHILD_DOCUMENT_FIELDS[CONTACTS_COLLECTION]}
    )
    contacts = _numbered_contacts(lines, rules, owners)
    return records.selectExpr(
        "collection AS index_name", "ent_id", "doc_id", "document"
    ).union(
        contacts.selectExpr(
            literal(CONTACTS_COLLECTION), "ent_id", "doc_id", contact_expr
        )
    )
