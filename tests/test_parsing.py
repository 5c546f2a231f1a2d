"""Tests for line validation and cleaning. Inputs are synthetic, and many are deliberately malformed."""

import json
import math
import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from firmograph.operators.feed_reports import key_profile
from firmograph.operators.messages import project_messages
from firmograph.operators.parsing import clean_lines, validate_lines
from firmograph.operators.records import deduplicate_records
from tests.building import make_feed, make_feed_row, raw, table
from tests.comparing import collect_rows

WHITE_SPACE = "".join(map(chr, range(33)))
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


class RawJsonNumber(str):
    """The original text of a JSON number literal."""


def compact(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(compact, value))}]"
    if isinstance(value, dict):
        members = (f"{compact(key)}:{compact(item)}" for key, item in value.items())
        return "{" + ",".join(members) + "}"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_lenient_date(text: str) -> str | None:
    if not (match := re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)):
        return None
    year, month, day = map(int, match.groups())
    year, month = divmod(year * 12 + month - 1, 12)
    normalized_date = date(year, month + 1, 1) + timedelta(day - 1)
    return str(normalized_date) if normalized_date.year >= 1800 else None


def compute_reference_clean_result(line: str) -> str | dict:
    """Return the rejection reason for an invalid line, or the cleaned fields for a valid one."""
    match = re.fullmatch(r"([^|{]*)\|[^{]*(\{.*)", line)
    try:
        document = json.loads(
            match[2], parse_float=RawJsonNumber, parse_int=RawJsonNumber
        )
    except (TypeError, ValueError):
        return "malformed"
    if not match[1].strip(WHITE_SPACE):
        return "malformed"
    fields = {}
    for name, value in document.items():
        if isinstance(value, dict) and list(value) in (
            ["$oid"],
            ["$numberLong"],
            ["$numberDouble"],
        ):
            (value,) = value.values()
        value = value if value is None or isinstance(value, str) else compact(value)
        if not (value or "").strip(WHITE_SPACE):
            continue
        if name in ("createdAt", "updatedAt", "checkedAt"):
            if not (
                re.fullmatch(NUMBER_PATTERN, value) and 0 <= Decimal(value) < 2**31
            ):
                return "bad_time"
            value = f"{datetime.fromtimestamp(math.floor(Decimal(value)), UTC):%Y-%m-%d %H:%M:%S}"
        elif re.search("([Dd]ate|[Tt]ime|At|lastActive|^valFrom|^valTo)$", name):
            value = parse_lenient_date(value)
        if value is not None:
            fields[name] = str(value)
    return {None: "no_key", "empty": "sentinel"}.get(fields.get("entId"), fields)


def generate_random_line(rng: random.Random) -> str:
    scalars = (
        *(
            "1.50",
            "12345678.9",
            "1e3",
            "1E+400",
            "-0",
            "0",
            "0.0001",
            "-7",
            "100.0",
            "true",
            "null",
        ),
        '""',
        '" \\t"',
        '" a "',
        '"1.50"',
        '"0"',
        '"a|b{c}"',
        '"\\u4e2d\\n"',
        '"𠮷"',
        '"x:1.50,"',
        '"\\ud83d\\ude42"',
        '"[1.50]"',
        '"{\\"n\\": 1.50}"',
        '"2019-02-30 1"',
        '"0001-01-01"',
        '"{\\"$numberLong\\":\\"5\\"}"',
        '"\\u007b\\"$oid\\":1}"',
        '"[\\\\uD83D\\\\uDE42"',
        "1.5",
        '{"$numberLong":"12"}',
        '{"$numberDouble" : "NaN"}',
        '{"$numberDouble":1.50}',
    )
    epochs = (
        "1605974400",
        "1.605974400123e+09",
        "5.75",
        '"17"',
        '{"$numberLong":"9"}',
        "null",
        "-1",
        "1605974399.99999999",
        "2147483647.99999999",
        '{"$numberDouble":1605974399.99999999}',
    )
    space = rng.choice(["", "", " "])

    def generate_value(depth: int) -> str:
        type_selector = rng.random() if depth < 2 else 1
        items = (
            [generate_value(depth + 1) for _ in range(rng.randrange(3))]
            if type_selector < 0.3
            else []
        )
        if type_selector < 0.15:
            return f"[{f',{space}'.join(items)}]"
        if type_selector < 0.3:
            return (
                "{"
                + ",".join(f'"k{n}":{space}{item}' for n, item in enumerate(items))
                + "}"
            )
        return rng.choice(scalars)

    members = {
        name: generate_value(0)
        for name in rng.sample(["a", "b", "_id", "pubDate", "valTo", "名"], 4)
    }
    members["createdAt"] = rng.choice(epochs)
    members["entId"] = rng.choice(['"e"'] * 8 + ['"empty"', '" "', "7", "1.50"])
    pairs = [f'"{name}"{space}:{space}{item}' for name, item in members.items()]
    rng.shuffle(pairs)
    line = rng.choice(["ent|", " ent\t|retry "]) + "{" + ",".join(pairs) + "}"
    return rng.choice(
        [line] * 12 + [line[: rng.randrange(len(line))], line + "}", line[4:]]
    )


def test_cleaning_matches_reference_on_random_lines(spark):
    rng = random.Random(1)
    validated = validate_lines(
        make_feed(spark, *(raw(generate_random_line(rng)) for _ in range(3000)))
    )
    reasons = set()
    for row in validated.select("raw_line", "reason", "fields").collect():
        assert (row.reason or row.fields) == compute_reference_clean_result(
            row.raw_line
        ), row.raw_line
        reasons.add(row.reason)
    assert reasons == {None, "malformed", "bad_time", "no_key", "sentinel"}


def test_reports_first_applicable_rejection_reason(spark):
    expected = {
        'ent|{"entId":"a","n":NaN}': "malformed",
        'ent|{"entId":"a",}': "malformed",
        'ent|{"entId":"a"}]': "malformed",
        'ent|{"entId":"a"},null]junk': "malformed",
        'ent|{"entId":"a"},{"":""}': "malformed",
        **{
            f'ent|{{"entId":"a",{invalid_member}}}': "malformed"
            for invalid_member in ('"n":01.5', '"n":1.', "1.5:2")
        },
        'ent|{"entId":"empty","checkedAt":1605974400000}': "bad_time",
        'ent_invest_company|{"entId":null}': "no_key",
        'ent_invest_company|{"entId":"empty"}': "sentinel",
        'ent_invest_company|{"entId":"a","isBrunch":""}': "missing_field",
        'ent_invest_company|{"entId":"Empty","isBrunch":0}': None,
    }
    validated = validate_lines(make_feed(spark, *map(raw, expected)))
    assert dict(validated.select("raw_line", "reason").collect()) == expected


def test_preserves_number_and_string_literals(spark):
    expected = {
        '"createdAt":1605974399.99999999': {"createdAt": "2020-11-21 15:59:59"},
        '"createdAt":2147483647.99999999': {"createdAt": "2038-01-19 03:14:07"},
        r'"n":"{\"$numberLong\":\"5\"}"': {"n": '{"$numberLong":"5"}'},
        '"price":1.50,"x":{"price":1.5}': {"price": "1.50", "x": '{"price":1.5}'},
        '"{key":["{text",1.0]': {"{key": '["{text",1.0]'},
    }
    lines = clean_lines(
        make_feed(spark, *(raw(f'ent|{{"entId":1.50,{text}}}') for text in expected))
    )
    assert lines.select("ent_id", "fields").collect() == [
        ("1.50", fields | {"entId": "1.50"}) for fields in expected.values()
    ]


def test_duplicate_json_key_keeps_first_value(spark):
    lines = clean_lines(
        make_feed(spark, raw('ent|{"entId":"a","x":1,"x":2,"entId":"b"}'))
    )
    assert collect_rows(deduplicate_records(lines).select("ent_id", "fields")) == [
        {"ent_id": "a", "fields": {"entId": "a", "x": "1"}}
    ]


def test_key_profile_includes_all_well_formed_lines(spark):
    line = 'ent|{"a":{"x":1,"x":2},"b":1e400,"b":"again","c":"\\t","d":[],"e":true,"f":null}'
    actual = key_profile(make_feed(spark, raw(line))).select(
        "field_name", "json_type", "blank_count"
    )
    assert sorted(actual.collect()) == [
        ("a", "object", 0),
        ("b", "number", 0),
        ("c", "string", 1),
        ("d", "array", 0),
        ("e", "boolean", 0),
        ("f", "null", 1),
    ]


def test_deduplicates_reformatted_copies_and_keeps_distinct_versions(spark):
    lines = clean_lines(
        make_feed(
            spark,
            make_feed_row("ent", "a", x=1, y="中"),
            raw(
                'ent|{ "y" : "\\u4e2d", "x" : {"$numberLong":"1"}, "z": " ", "entId":"a"}',
                day=25,
            ),
            make_feed_row("ent", "a", x="中", y=1),
            make_feed_row("ent", "a", x="1中"),
        )
    )
    assert sorted(row.copies for row in deduplicate_records(lines).collect()) == [
        1,
        1,
        2,
    ]
    assert lines.select("record_id").distinct().count() == 3


def test_long_strings_are_not_truncated(spark):
    long_text = json.dumps('长"\\' * 60_000)
    line = f'ent|{{"entId":"a","price":1.50,"list":[{long_text}],"text":{long_text}}}'
    assert clean_lines(
        make_feed(spark, raw(line))
    ).first().fields == compute_reference_clean_result(line)


def test_message_projection_preserves_number_literals(spark):
    raw_lines = [
        '{"ctime":1.6e12,"mobile":" ","sign":"x"}',
        '{"ctime":1',
        '{"ctime":1},null]junk',
    ]
    messages = table(spark, "message_lines", [(line,) for line in raw_lines])
    assert collect_rows(project_messages(messages).select("ctime", "mobile")) == [
        {"ctime": "1.6e12", "mobile": " "},
        *[{"ctime": None, "mobile": None}] * 2,
    ]
