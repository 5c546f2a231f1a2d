"""Synthetic edge-case rows. Many are intentionally malformed."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import make_feed_row, raw

EDGE_CASE_FEED_LINES = [
    raw(""),
    raw("|"),
    raw("ent|[1]"),
    raw('{"entId":"a|b"}'),
    raw('ent|{"entId":"trailing"} x'),
    raw('ent|{"entId":"two"}{"entId":"objects"}'),
    raw('ent|{"entId":"two"},{"entId":"objects"}'),
    raw("ent|{'entId':'single quotes'}"),
    raw("ent|{}"),
    raw('\tent |noise {"entId":"odd 1","entName":"有噪音"} '),
    raw('奇怪/的 集合|{"entId":"odd 1","":"no name","a,b":"say \\"x\\""}'),
    make_feed_row(
        "ent",
        "odd 1",
        "m1",
        createdAt=100,
        opScope="）甲（乙（丙）丁",
        regCaption="-0.004",
    ),
    make_feed_row(
        "ent",
        "odd 1",
        "m1",
        createdAt=100,
        legalName="乙",
        employeesMin="+7",
        regCapCurCN=" 美元 ",
    ),
    make_feed_row(
        "ent", "odd 1", "m1", createdAt=100, legalName="甲", employeesMax="2147483648"
    ),
    make_feed_row(
        "ent",
        "odd 1",
        None,
        23,
        legalName="无时间",
        corpStatusString=" 注销",
        location="[1,2]",
    ),
    make_feed_row(
        "ent",
        "odd 2",
        "m2",
        22,
        createdAt=0,
        opScope="（（只有括号））",
        category="\t环一 ",
    ),
    make_feed_row(
        "ent",
        "odd 2",
        "m2",
        22,
        updatedAt=2147483647,
        regCaption="1e30",
        entTypeCN="a.b(c",
    ),
    make_feed_row("ent", "odd 2", "m3", 24, updatedAt=2147483648, entName="被拒绝"),
    make_feed_row(
        "ent",
        "odd 3",
        "m4",
        createdAt={"$numberLong": "5"},
        opScope="abc，环二",
        entName="环甲",
    ),
    make_feed_row(
        "ent",
        "odd 4",
        "m5",
        28,
        entName="环乙",
        location={"coordinates": ["1e1", -2, 3]},
    ),
    make_feed_row(
        "ent",
        " odd 4",
        "m6",
        estDate="1799-13-01",
        apprDate="9999-12-32",
        opScope="𠮷🙂（",
    ),
    make_feed_row(
        "ent",
        12345,
        "m7",
        estDate="2020-00-00",
        apprDate="1800-01-01",
        entTypeCN="协会",
    ),
    make_feed_row("ent_invest_company", "odd 3", "i1", brunch="环乙", isBrunch=0),
    make_feed_row("ent_invest_company", "odd 4", "i2", 25, brunch="环甲", isBrunch="1"),
    make_feed_row("ent_invest_company", "odd 4", "i3", brunch="环乙", isBrunch="?"),
    make_feed_row("ent_invest_company", "odd 4", "i4", brunch="环甲", isBrunch=" "),
    make_feed_row(
        "ent_apps", "odd 1", "a1", appFraction="1e300", appDownloadCount=2147483647
    ),
    make_feed_row("ent_apps", "odd 1", "a1", 22, appFraction=4, appDownloadCount="3.0"),
    make_feed_row(
        "ent_apps", "odd 1", "a2", 23, appFraction="1e999", appDownloadCount=2147483647
    ),
    make_feed_row("ent_apps", "odd 1", None, 23, appFraction=" 5", appScore=".5"),
    make_feed_row(
        "ent_contacts",
        "odd 1",
        None,
        22,
        content="x",
        type="01",
        source={"name": "年报"},
    ),
    make_feed_row(
        "ent_contacts",
        "odd 1",
        None,
        22,
        content="y",
        type=6,
        source=[{"name": "年报"}, {}],
    ),
    make_feed_row(
        "ent_contacts",
        "odd 1",
        "c1",
        23,
        content="y",
        source=[{"name": None, "url": None}],
    ),
    make_feed_row(
        "ent_website",
        "odd 1",
        "w1",
        22,
        domainTitle="t",
        domainKeyword="-★,,",
        icpList="[broken",
    ),
    make_feed_row(
        "ent_website",
        "odd 2",
        "w2",
        22,
        domainTitle="t",
        domainKeyword=",a,b",
        ipList=[{}],
    ),
    make_feed_row(
        "ent_website",
        "odd 3",
        "w3",
        ipList=[{"regDate": "2020-12-01"}],
        icpList=[{"regDate": "2001-01-01"}],
    ),
    make_feed_row(
        "ent_recruit",
        "odd 1",
        "r1",
        title="甲",
        rdate="2020-11-02",
        num="-3",
        salaryTo="1e3",
    ),
    make_feed_row(
        "ent_recruit",
        "odd 1",
        "r2",
        title="甲",
        rdate="2020-11-02",
        salaryFrom=2147483647,
        salaryTo=2147483647,
    ),
    make_feed_row(
        "ent_recruit",
        "odd 1",
        "r3",
        title="乙",
        rdate="2020-11-01",
        jobDesc="a \n ,b\n,c\r",
    ),
    make_feed_row("ent_funding_event", "odd 1", "f1", pubDate="2020-02-30", stag=" A "),
    make_feed_row(
        "ent_funding_event", "odd 1", "f2", 22, pubDate="2020-03-01", stag="Z"
    ),
    make_feed_row("ent_funding_event", "odd 1", "f3", 23, pubDate="2021-01-01"),
    make_feed_row("ent_court_notice", "odd 1", "n1", caseDesc="\\r\\n"),
    make_feed_row("ent_court_notice", "odd 1", "n1", 22, caseDesc=" "),
    make_feed_row("ent_cert", "odd 1", None, 22, certType=",b,,a "),
    make_feed_row("ent_keyperson", "odd 1", "k1", name="a|b"),
    make_feed_row("ent_keyperson", "odd 1", "k2", name="a", positionCN="b|"),
]

EDGE_CASE_ROWS = {
    "feed_lines": EDGE_CASE_FEED_LINES * 2,
    "export_lines": [
        {
            "file_path": "exports/ent/2020-11-29",
            "raw_line": '{"entId":"odd 1","entName":"a\\rb"}\r',
        },
        {"file_path": "exports/ent/2020-11-29\n", "raw_line": "{}"},
        {"file_path": "exports/Ent/2020-11-29", "raw_line": "{}"},
        {"file_path": "exports/2021-02-29/ent.json", "raw_line": "{}"},
        {"file_path": "exports/2020-02-29/null.json", "raw_line": ""},
    ],
    "message_lines": [
        {"raw_line": text}
        for text in ("", "null", '{"mobile":"1"} x', ' {"mobile":"","ctime":0} ')
    ],
    "industry_tree": [
        {"node_id": "r1", "node_ord": 9001, "parent_id": "r2", "node_name": "环一"},
        {"node_id": "r2", "node_ord": 9002, "parent_id": "r1", "node_name": "环二"},
        {"node_id": "r2345678", "node_ord": 9003, "parent_id": "0111", "node_name": ""},
    ],
    "match_rules": [
        {
            "rule_ord": 9001,
            "rule_set": "org_type",
            "rule_label": " 符号 ",
            "needle": ".b(",
        },
    ],
    "company_index": [
        {"index_id": "odd a", "ent_id": "odd 1", "cert_type": "b,c"},
        {"index_id": "odd b", "ent_id": "odd 1", "app_count": 1, "system_tags": ""},
    ],
    "store_bids": [
        {
            "doc_id": "odd 1",
            "ent_id": None,
            "bid_text": ' "a"\r\n\\ ',
            "created_at": 1605974399.5,
        },
        {
            "doc_id": "odd 2",
            "ent_id": "",
            "created_at": 1605974400.0,
            "updated_at": 1605974400.5,
        },
    ],
    "store_contacts": [
        {"doc_id": "odd 2", "ent_id": "odd 1", "contact_value": "y"},
        {
            "doc_id": "odd 1",
            "ent_id": "odd 1",
            "contact_value": "y",
            "sources": [{}, {}],
        },
    ],
    "peer_reviews": [
        {"review_id": -1},
        {"review_id": -2, "ent_id": "odd 1", "verdict": "peer"},
    ],
    "store_websites": [
        {"doc_id": "odd 1", "ent_id": "odd 2", "ip_list": [{}, {"ips": []}]}
    ],
}


def copy_with_edge_case_rows(source: Path, target: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)
