from datetime import date
from decimal import Decimal

import pytest

from firmograph.functions import dates, json_text, numbers, text
from firmograph.functions.sql import camel_case, literal, snake_case
from tests.building import setting

CASES = {
    "literal": (
        str,
        {value: value for value in ("it's", "a\\b", "\x00\n", "${x}", "%_", "𠮷")},
    ),
    "trimmed": (text.trimmed, {"\x01 a b\t\n": "a b", "　a": "　a", " \t": "", "": ""}),
    "has_text": (
        text.has_text,
        {" a": True, "　": True, "\x00 \n": False, None: False},
    ),
    "integer": (
        numbers.integer,
        {
            "+7": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "3.0": None,
            " 3": None,
            "3\n": None,
        },
    ),
    "number": (
        numbers.number,
        {
            "1.": 1.0,
            "-.5e1": -5.0,
            "NaN": None,
            "1e999": None,
            "1d": None,
            "0x1": None,
            "1 ": None,
        },
    ),
    "decimal": (
        lambda value: numbers.parse_decimal(value, 18, 2),
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.0049999999999999999999": Decimal("1.00"),
            "5e-3": Decimal("0.01"),
            "1e-99999999": Decimal("0.00"),
            "1e16": None,
            "1e99999999": None,
            "5万": None,
        },
    ),
    "rounded_down": (
        numbers.rounded_down,
        {
            "1604197431.99999999999": 1604197431,
            "1.5e3": 1500,
            "-0.5": -1,
            "soon": None,
            "": None,
        },
    ),
    "lenient_date": (
        dates.lenient_date,
        {
            "2019-02-30 10:00": date(2019, 3, 2),
            "2020-00-00": date(2019, 11, 30),
            "1799-13-01": date(1800, 1, 1),
            "1800-01-00": None,
            "9999-12-32": None,
            "2002-09-0": None,
            "２０２０-01-01": None,
        },
    ),
    "strict_date_text": (
        dates.strict_date_text,
        {"2019-02-30 10:00": "2019-02-30", "1800-01-01": None, " 2019": " 2019"},
    ),
    "utc_text": (
        lambda value: dates.utc_text(dates.epoch_to_timestamp(f"bigint({value})")),
        {
            "0": "1970-01-01 00:00:00",
            "2147483647": "2038-01-19 03:14:07",
            "2147483648": None,
        },
    ),
    "export_day": (
        lambda value: dates.export_day(dates.utc_time(value)),
        {
            "2020-11-21 15:59:59": date(2020, 11, 21),
            "2020-11-21 16:00:00": date(2020, 11, 22),
        },
    ),
    "json_array": (
        json_text.json_array,
        {
            '[1, {"a" : null}]': ["1", '{"a":null}'],
            "[1] x": [],
            '{"a":[]}': [],
            "no": [],
            None: [],
        },
    ),
    "unwrapped": (
        json_text.unwrapped,
        {
            '{"$numberDouble":"NaN"}': "NaN",
            '{"$numberLong":5}': "5",
            '{"$oid":"a\\"b"}': 'a"b',
            '{"$oid":"a","b":1}': '{"$oid":"a","b":1}',
            '{"$date":1}': '{"$date":1}',
        },
    ),
    "comma_set_union": (
        lambda value: text.comma_set_union(value, "array('b,,c', 'a')"),
        {"c, a": " a,a,b,c", None: "a,b,c"},
    ),
    "quoted_csv": (
        lambda value: text.quoted_csv(f"array({value}, NULL)"),
        {'a"b,\n': '"a""b,\n",""'},
    ),
    "folder_name": (
        lambda value: f"left({text.folder_name(value)}, 6)",
        {"ent_apps": "ent_ap", "..": "other-", "集合": "other-", "a" * 300: "other-"},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_scalar_function(spark, name, ansi):
    function, expected = CASES[name]
    values = ", ".join(
        "NULL" if value is None else literal(value) for value in expected
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        input_df = spark.range(1).selectExpr(f"explode(array({values})) AS value")
        assert (
            dict(input_df.selectExpr("value", function("value")).collect()) == expected
        )


def test_converts_between_camel_case_and_snake_case():
    assert list(map(snake_case, ["regCapCurCN", "pName"])) == [
        "reg_cap_cur_cn",
        "p_name",
    ]
    assert list(map(camel_case, ["p_name", "is_top500", "_id"])) == [
        "pName",
        "isTop500",
        "_id",
    ]
