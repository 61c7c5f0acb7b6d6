"""Fuzz tests comparing the parsers with Python's standard library on randomly mutated inputs."""

import csv
import json
import random
import re
from decimal import Decimal

from tests.comparison import assert_same_rows
from tests.made_up import (
    make_csv_line,
    make_csv_export,
    make_df,
    make_message,
    payload,
    make_request,
)
from tillwatch.operators.csv_cells import find_parse_errors
from tillwatch.operators.messages import decode
from tillwatch.operators.requests import REQUEST_DEFAULTS, validate
from tillwatch.schema import PAYMENT_COLUMNS, PAYMENT_FIELDS
from tillwatch.sources.history import (
    filter_data_lines,
    read_history,
    write_history_files,
)

NON_FINITE = ("NaN", "Infinity", "-Infinity")
MUTATION_FRAGMENTS = [
    *'"",,::{}[]\\ -+.e01x\'\t',
    "null",
    "true",
    "NaN",
    '"amount": 2, ',
    '"step": "4", ',
    '"k": [{"a": 1}], ',
]


def mutate_texts(originals, count=6000):
    rng = random.Random(11)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *MUTATION_FRAGMENTS])
                + text[offset + rng.choice([0, 0, 1, 2]) :]
            )
        yield text


def mutated_json():
    mistyped_payload = payload(
        amount="5.5", isfraud=1.0, step=[1, {"x": 2}], namedest={"a": [1, "b"]}
    )
    return list(mutate_texts([payload(), mistyped_payload, '{"step": 1, "amount": 2}']))


def parse_json_object(text):
    try:
        parsed = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def is_decimal(text):
    return isinstance(text, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text
    )


def is_number(value):
    return type(value) in (int, float, Decimal) or value in NON_FINITE


def test_decode_matches_reference_parser(spark):
    texts = mutated_json()
    numeric_fields = [field for field in PAYMENT_FIELDS if field.type != "string"]
    expected = []

    def decode_field(field, value):
        if field.type == "int":
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        return float(value) if is_number(value) else None

    for text in texts:
        parsed = parse_json_object(text)
        raw_values = [(parsed or {}).get(field.key) for field in numeric_fields]
        values = list(map(decode_field, numeric_fields, raw_values))
        expected.append(
            (
                text,
                *values,
                parsed is None or values.count(None) > raw_values.count(None),
            )
        )
    messages = make_df(
        spark, "raw_messages", [make_message(n, text) for n, text in enumerate(texts)]
    )
    assert_same_rows(
        decode(messages).select(
            "payload", *[field.name for field in numeric_fields], "corrupt"
        ),
        expected,
    )


def test_validate_matches_reference_parser(spark):
    def coerce_field(field, parsed):
        value = (
            None
            if parsed is None
            else parsed.get(field.key, REQUEST_DEFAULTS.get(field.name))
        )
        if field.type == "string":
            return value if isinstance(value, str) else None
        if not (is_number(value) or isinstance(value, bool) or is_decimal(value)):
            return None
        if field.type == "double":
            return float(value)
        exact = Decimal(value)
        return (
            int(exact)
            if exact.is_finite() and -(2**63) <= exact < 2**63 and exact == int(exact)
            else None
        )

    texts = mutated_json()
    expected = [
        (
            text,
            *(coerce_field(field, parse_json_object(text)) for field in PAYMENT_FIELDS),
        )
        for text in texts
    ]
    requests = make_df(
        spark, "api_requests", [make_request(n, text) for n, text in enumerate(texts)]
    )
    assert_same_rows(validate(requests).select("body", *PAYMENT_COLUMNS), expected)


def test_csv_parsing_matches_reference_parser(spark, tmp_path):
    def cast_cell(field, cell):
        if cell and field.type != "string" and not is_decimal(cell):
            raise ValueError(cell)
        return (
            {"int": int, "double": float, "string": str}[field.type](cell)
            if cell
            else None
        )

    def parse_line(line):
        try:
            (cells,) = csv.reader([line], strict=True)
            values = tuple(
                cast_cell(*pair) for pair in zip(PAYMENT_FIELDS, cells, strict=True)
            )
        except (ValueError, csv.Error):
            return None
        unquoted_cells = re.sub(r'(?<![^,])"([^"]|"")*"', "", line).split(",")
        return None if any(cell.count('"') % 2 for cell in unquoted_cells) else values

    texts = list(
        mutate_texts(
            [
                make_csv_line(),
                make_csv_line(
                    step='"3"',
                    nameorig='"a, ""b"""',
                    amount="1e2",
                    isflaggedfraud='"0"',
                ),
            ]
        )
    )
    lines = make_df(spark, "history_lines", make_csv_export("x.csv", texts))
    expected = list(map(parse_line, texts))
    payments = read_history(spark, write_history_files(lines, tmp_path / "files"))
    assert_same_rows(
        payments.drop("file_name"), [values for values in expected if values]
    )
    error_lines = (
        find_parse_errors(filter_data_lines(lines)).select("line_no").distinct()
    )
    assert_same_rows(
        error_lines,
        [(line_no,) for line_no, values in enumerate(expected, start=2) if not values],
    )
