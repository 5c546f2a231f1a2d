"""From tagged feed lines, ``collection|{json}``, to validated and cleaned lines.

A *clean line* is what all company jobs start from. It has these columns:

``collection``, ``load_date``
    the tag of the line and the load that brought it
``ent_id``, ``doc_id``
    the company and the crawled document
``created_at``, ``updated_at``, ``record_time``
    the document's times; the record time is the second, else the first
``fields``
    all cleaned fields as a map of texts; blank and invalid ones are absent
``record_id``
    128 bits that are equal for lines with equal fields, however their keys were ordered or spaced

Everything here works line by line, so it serves batches and streams alike. A filter on
``collection`` or ``load_date`` runs before any JSON is parsed, and ``fields`` is only computed
for readers that ask for it.
"""

from pyspark.sql import DataFrame

from firmograph.functions.dates import (
    EPOCH_FIELDS,
    epoch_to_timestamp,
    is_date_field,
    is_standard_date,
    lenient_date,
    may_be_time_field,
    utc_text,
)
from firmograph.functions.json_text import (
    is_scalar,
    is_object_id,
    parse_object_with_sentinel,
    protect_json_tokens,
    scalar,
    extract_single_object,
    unwrapped,
    extract_object_id,
    deduplicate_keys,
)
from firmograph.functions.numbers import rounded_down
from firmograph.functions.sql import (
    literal,
    map_lookup,
    evaluate_once,
    is_in,
    snake_case,
)
from firmograph.functions.text import has_text, null_if_blank, trimmed
from firmograph.operators.columns import with_pushdown_barrier

# The company id that crawlers write when they do not know the company.
PLACEHOLDER_ID = "empty"

# The field without which a line of that collection is rejected.
REQUIRED_FIELDS = {"ent_invest_company": "isBrunch"}

CLEAN_COLUMNS = (
    "collection",
    "load_date",
    "ent_id",
    "doc_id",
    "created_at",
    "updated_at",
    "record_time",
    "fields",
    "record_id",
)

# The fields that decide whether a line is accepted, and whose it is.
_ENVELOPE_FIELDS = ("_id", "entId", *EPOCH_FIELDS, *REQUIRED_FIELDS.values())

TAG = trimmed("substring_index(raw_line, '|', 1)")
_BODY = "substr(raw_line, instr(raw_line, '{'))"
IS_TAGGED = (
    "collection != '' AND NOT contains(collection, '{') AND contains(raw_line, '{')"
)


def _read_json(frame: DataFrame, text: str) -> DataFrame:
    return frame.selectExpr("*", f"{parse_object_with_sentinel(text)} AS marked")


def _read_bodies(feed: DataFrame, text: str = protect_json_tokens("body")) -> DataFrame:
    tagged = feed.selectExpr("*", f"{TAG} AS collection", f"{_BODY} AS body")
    return _read_json(tagged, f"IF({IS_TAGGED}, {text}, NULL)")


def with_document(frame: DataFrame, text: str) -> DataFrame:
    """Add ``document``: the ``protected`` values by key if the text is one object, else null."""
    return with_pushdown_barrier(
        _read_json(frame, protect_json_tokens(text)),
        document=extract_single_object("marked"),
    )


def parse_lines(feed: DataFrame, text: str = protect_json_tokens("body")) -> DataFrame:
    """Add ``collection``, ``body`` and the uncleaned ``document``, which is null if malformed.

    ``text`` is the body as it goes to the JSON reader.
    """
    return with_pushdown_barrier(
        _read_bodies(feed, text), document=extract_single_object("marked")
    )


def document_field(name: str) -> str:
    """One value of the ``document`` column, with its wrapper opened."""
    return unwrapped(f"document[{literal(name)}]")


def _envelope_field(name: str) -> str:
    return f"envelope[{_ENVELOPE_FIELDS.index(name)}]"


def _unwrap_envelope() -> str:
    """The ``sealed`` values of the envelope as text, and null where they are blank.

    Lambdas are interpreted, so the usual envelope, an id and some scalars, is opened without one.
    """
    doc_id, *others = (f"sealed[{at}]" for at in range(len(_ENVELOPE_FIELDS)))
    tests = [
        is_object_id(doc_id),
        *(f"{raw} >= '!' AND {is_scalar(raw)}" for raw in others),
    ]
    is_usual = " AND ".join(f"coalesce({test}, true)" for test in tests)
    usual = ", ".join([extract_object_id(doc_id), *map(scalar, others)])
    texts = f"transform(sealed, raw -> {unwrapped('raw')})"
    return f"IF({is_usual}, array({usual}), transform({texts}, text -> {null_if_blank('text')}))"


def _clean_fields() -> str:
    """The ``document`` with times and dates normalised, other values as text, and no blanks.

    This runs for every field of every line, so the id, usual names and usual dates take shortcuts.
    """
    time = utc_text(
        map_lookup("name", {name: snake_case(name) for name in EPOCH_FIELDS})
    )
    any_date = f"string({evaluate_once(unwrapped('raw'), lenient_date)})"
    is_epoch = is_in("name", EPOCH_FIELDS)
    dated = (
        f"CASE WHEN {is_epoch} THEN {time} "
        f"WHEN {is_standard_date('raw')} THEN substr(raw, 1, 10) ELSE {any_date} END"
    )
    cleaned = (
        f"CASE WHEN {may_be_time_field('name')} AND ({is_epoch} OR {is_date_field('name')}) "
        f"THEN {dated} WHEN name = '_id' THEN doc_id ELSE {unwrapped('raw')} END"
    )
    fields = (
        f"transform_values({deduplicate_keys('document')}, (name, raw) -> {cleaned})"
    )
    return f"map_filter({fields}, (name, cleaned) -> {has_text('cleaned')})"


def _rejection_reason() -> str:
    bad_time = " OR ".join(
        f"{snake_case(name)} IS NULL AND {_envelope_field(name)} IS NOT NULL"
        for name in EPOCH_FIELDS
    )
    incomplete = " OR ".join(
        f"collection = {literal(collection)} AND {_envelope_field(name)} IS NULL"
        for collection, name in REQUIRED_FIELDS.items()
    )
    return (
        "CASE WHEN document IS NULL THEN 'malformed' "
        f"WHEN {bad_time} THEN 'bad_time' "
        f"WHEN {_envelope_field('entId')} IS NULL THEN 'no_key' "
        f"WHEN {_envelope_field('entId')} = {literal(PLACEHOLDER_ID)} THEN 'sentinel' "
        f"WHEN {incomplete} THEN 'missing_field' END"
    )


def validate_lines(feed: DataFrame) -> DataFrame:
    """Every line with the ``reason`` to reject it, or else with the columns of a clean line.

    The reason is the first that applies of ``malformed``, ``bad_time``, ``no_key``, ``sentinel``
    (the placeholder id) and ``missing_field``.
    """
    raw = ", ".join(f"get(marked, 0)[{literal(name)}]" for name in _ENVELOPE_FIELDS)
    read = with_pushdown_barrier(
        _read_bodies(feed),
        document=extract_single_object("marked"),
        sealed=f"array({raw})",
    )
    opened = read.selectExpr("*", f"{_unwrap_envelope()} AS envelope")
    timed = opened.selectExpr(
        "*",
        *(f"{rounded_down(_envelope_field(name))} AS {name}" for name in EPOCH_FIELDS),
    ).selectExpr(
        "*",
        *(f"{epoch_to_timestamp(name)} AS {snake_case(name)}" for name in EPOCH_FIELDS),
    )
    judged = with_pushdown_barrier(
        timed,
        reason=_rejection_reason(),
        ent_id=_envelope_field("entId"),
        doc_id=_envelope_field("_id"),
        record_time="coalesce(updated_at, created_at)",
    )
    hashes = (
        "struct(xxhash64(entries) AS high, xxhash64(size(entries), entries) AS low)"
    )
    return (
        judged.selectExpr("*", f"{_clean_fields()} AS fields")
        .selectExpr("*", "sort_array(map_entries(fields)) AS entries")
        .selectExpr("*", f"{hashes} AS record_id")
    )


def filter_accepted_lines(screened: DataFrame) -> DataFrame:
    """The clean lines among screened ones, repeats included."""
    return screened.filter("reason IS NULL").selectExpr(*CLEAN_COLUMNS)


def rejected_lines(screened: DataFrame) -> DataFrame:
    """The rejected lines among screened ones, unchanged, with their origin and reason."""
    return screened.filter("reason IS NOT NULL").selectExpr(
        "folder",
        "load_date",
        "raw_line",
        "IF(reason = 'malformed', NULL, collection) AS collection",
        "reason",
        *(["file"] if "file" in screened.columns else []),
    )


def clean_lines(feed: DataFrame) -> DataFrame:
    """The accepted lines of a feed, cleaned, repeats included."""
    return filter_accepted_lines(validate_lines(feed))
