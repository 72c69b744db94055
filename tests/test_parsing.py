"""Fuzz tests comparing the text parsers with Python's. All input is synthetic and much is deliberately malformed."""

import json
import math
import random
import re
from collections import Counter

from auscult.operators.summaries import create_local_dataframe
from auscult.sources.exam_files import explode_delivery_lines, ingest_lines
from auscult.sources.requests import parse_payloads, with_defaults
from tests.brute_force import parse_exam_file

FIELDS = [
    "",
    "1",
    " 2.5 ",
    "-3e2",
    "+.5",
    "1,5",
    "1;5",
    "NA",
    "1e999",
    '"7"',
    '" 8 "',
    '"a;b,c"',
    '"9"""',
    '""',
    "é",
]
HEADERS = ["id", "age", '"ap_hi"', "weight", " height", '"a;b"', "Gluc", ""]

JSON_VALUES = [
    *[
        "0",
        "-0",
        "31",
        "-2.5E+1",
        "1e-400",
        "1e999",
        "9" * 30,
        "01",
        "1.",
        ".5",
        "+1",
        "NaN",
        "Infinity",
        "0x1F",
    ],
    *[
        '"31"',
        '" 31 "',
        r'"\u0033"',
        r'"31\n"',
        '"3 1"',
        '"31d"',
        '"1."',
        '""',
        '"\t"',
        r'"\x"',
        "'31'",
    ],
    *["null", "true", "[]", "[31]", "[31,]", '{"bmi": 40}', "/* */ 31", ""],
]
JSON_TEMPLATES = [
    *["{%s}", " {\n%s}\r\n", '{"note": "}", %s}', '{"seal": [], %s}'],
    *[
        "{%s,}",
        "{%s",
        "{%s}}",
        "{%s} 1",
        "[{%s}]",
        '{%s},"x":1',
        "{%s},{}",
        "{%s}]}",
        '{%s}],"x":[1',
    ],
]


def random_csv_body(rng: random.Random) -> str:
    separator = rng.choice(";,")
    header = rng.sample(HEADERS, rng.randint(1, 5))
    records = [
        rng.choices(FIELDS, k=rng.randint(0, len(header) + 1))
        for _ in range(rng.randint(0, 6))
    ]
    lines = [
        separator.join(fields) + rng.choice(["\n", "\r\n", "\n\n"])
        for fields in [header, *records]
    ]
    return rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + "".join(lines)


def expected_bmi(payload: str) -> float | None:
    """Return the BMI, the default if it is missing or invalid, or None if the payload is not a JSON object."""
    try:
        document = json.loads(payload, parse_int=float, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    value = document.get("bmi")
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    ):
        value = float(value)
    return value if isinstance(value, float) and math.isfinite(value) else 25.0


def test_ingestion_matches_csv_module_on_random_files(spark):
    rng = random.Random(0)
    files = [(file_id, "made up.csv", random_csv_body(rng)) for file_id in range(2000)]
    lines_df = explode_delivery_lines(
        create_local_dataframe(
            spark, files, "file_id bigint, file_name string, body string"
        )
    )
    expected = Counter(
        (file_id, *row)
        for file_id, name, body in files
        for row in parse_exam_file(name, body)[0]
    )
    assert Counter(map(tuple, ingest_lines(lines_df).rows.collect())) == expected


def test_payload_parsing_matches_json_module(spark):
    members = [
        f'"{key}": {value}'
        for key in ("bmi", r"b\u006di", "other")
        for value in JSON_VALUES
    ]
    payloads = [template % member for template in JSON_TEMPLATES for member in members]
    parsed = with_defaults(
        parse_payloads(create_local_dataframe(spark, zip(payloads), "payload string"))
    ).collect()
    actual = {row.payload: row.bmi if row.readable else None for row in parsed}
    assert actual == {payload: expected_bmi(payload) for payload in payloads}
