"""Tests for message encoding, decoding and request validation. All malformed payloads are synthetic."""

import json

import pytest

from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import INF, NAN, make_df, make_message, payload, make_request
from tillwatch.operators.messages import dead_letters, decode
from tillwatch.operators.requests import validate
from tillwatch.plans import intake
from tillwatch.schema import PAYMENT_COLUMNS, PAYMENT_FIELDS

MALFORMED_RESULT = (None, None, None, True)
DECODE_CASES = {
    '{"step": 1, "type": "A", "amount": 5}': (1, "A", 5.0, False),
    ' {\n"step": -0, "type": "\\u00e9 ", "amount": 1e999}\n': (0, "é ", INF, False),
    '{"step": 1.0, "type": "A", "amount": 5}': (None, "A", 5.0, True),
    '{"step": "1", "type": "A", "amount": "5.5"}': (None, "A", None, True),
    '{"step": 3000000000, "type": true, "amount": -Infinity}': (
        None,
        "true",
        -INF,
        True,
    ),
    '{"step": 1, "type": 7, "amount": NaN}': (1, "7", NAN, False),
    '{"type": [1,2], "amount": "NaN"}': (None, "[1,2]", NAN, False),
    '{"step": null, "Amount": 5, "inner": {"amount": 1}, "ended": 0, "misfit": 1}': (
        None,
        None,
        None,
        False,
    ),
    '{"step": 1, "step": "x"}': (None, None, None, True),
    '{"step": "x", "step": 1, "amount": 1, "amount": 2}': (1, None, 2.0, False),
    '{"amount": {"step": 4}}': (None, None, None, True),
    '{"type": "cut off by a tab\t, "step": 1}': MALFORMED_RESULT,
    "{}": (None, None, None, False),
    " \t\n": (None, None, None, False),
    None: (None, None, None, False),
    **dict.fromkeys(
        [
            '{"step": 1',
            '{"step": 1,}',
            "{'step': 1}",
            '[{"step": 1}]',
            "null",
            "7",
            "ping",
        ],
        MALFORMED_RESULT,
    ),
    **dict.fromkeys(
        ['{"step": 1} x', '{"step": 1}}', '{"step": 1}]', '{"step": 1},{"step": 2}'],
        MALFORMED_RESULT,
    ),
}


def test_decode_nulls_only_invalid_fields(spark):
    messages = make_df(
        spark,
        "raw_messages",
        [make_message(n, text) for n, text in enumerate(DECODE_CASES)],
    )
    actual = decode(messages).select("payload", "step", "type", "amount", "corrupt")
    assert_same_rows(
        actual, [(text, *expected) for text, expected in DECODE_CASES.items()]
    )


def test_dead_letters_report_first_error(spark):
    texts = [
        "[]",
        payload(amount=NAN, newbalancedest="1"),
        payload(oldbalanceorg=INF),
        payload(step="x", type=None),
    ]
    dead_letters_df = dead_letters(
        decode(
            make_df(
                spark,
                "raw_messages",
                [make_message(n, text) for n, text in enumerate(texts)],
            )
        )
    )
    expected = [
        (0, "unreadable", None),
        (1, "missing", "newbalancedest"),
        (2, "non_finite", "oldbalanceorg"),
    ]
    assert_same_rows(dead_letters_df.select("message_id", "reason", "field"), expected)


def payload_with_raw_field(key: str, literal: str) -> str:
    return f'{payload()[:-1]}, "{key}": {literal}}}'


@pytest.mark.parametrize(
    ("name", "accepted", "refused"),
    [
        (
            "amount",
            {
                "-1": -1.0,
                '"5.5"': 5.5,
                '" +.5e1 "': 5.0,
                '"7."': 7.0,
                "true": 1.0,
                "NaN": NAN,
                '"-Infinity"': -INF,
            },
            [
                "null",
                '""',
                '"1,250.00"',
                '"true"',
                '"5f"',
                '"0x10"',
                '"inf"',
                '"nan"',
                '"٣"',
                "[1]",
                '{"value": 1}',
            ],
        ),
        (
            "step",
            {
                "1.0": 1,
                '"12"': 12,
                '"1.50e1"': 15,
                "1e3": 1000,
                "false": 0,
                "-0.0": 0,
                str(2**63 - 1): 2**63 - 1,
            },
            [
                "null",
                "1.5",
                '"0.1"',
                "NaN",
                str(2**63),
                "1e19",
                '"1.0000000000000000000001"',
                '"1e-999999999"',
            ],
        ),
        (
            "type",
            {'""': "", '" new "': " new ", '"7"': "7"},
            ["null", "7", "true", "NaN", '["A"]'],
        ),
    ],
)
def test_request_fields_are_coerced_or_rejected(spark, name, accepted, refused):
    literals = [*accepted, *refused]
    requests = make_df(
        spark,
        "api_requests",
        [
            make_request(n, payload_with_raw_field(name, text))
            for n, text in enumerate(literals)
        ],
    )
    expected = [
        (n, accepted.get(text), [] if text in accepted else [name])
        for n, text in enumerate(literals)
    ]
    assert_same_rows(validate(requests).select("request_id", name, "errors"), expected)


@pytest.mark.parametrize(
    "extra", ["", ', "memo": null'], ids=["plain", "with an unrelated key"]
)
def test_rejects_payloads_that_require_lenient_parsing(spark, extra):
    base_payload = f"{payload()[:-1]}{extra}}}"
    injections = [
        f'{base_payload}],"x":[1',
        f'{base_payload}],"ended":true}} junk',
        f'],"found":[{base_payload}',
        f"{base_payload},{base_payload}]}} junk",
    ]
    unquoted = [
        payload_with_raw_field(key, number + extra)
        for key in ("amount", "other")
        for number in ("+INF", "-INF", "+Infinity")
    ]
    quoted = [
        payload_with_raw_field("amount", f'"{number}"{extra}')
        for number in ("+INF", "-INF", "+Infinity", "\\u002bINF")
    ]
    valid_payloads = [
        base_payload,
        payload_with_raw_field("note", f'"say \\" +INF"{extra}'),
        payload_with_raw_field("other", f"-Infinity{extra}"),
    ]
    expected_errors = dict.fromkeys(
        injections + unquoted, (["body"], "unreadable")
    ) | dict.fromkeys(quoted, (["amount"], "missing"))
    messages = make_df(
        spark,
        "raw_messages",
        [
            make_message(n, text)
            for n, text in enumerate([*expected_errors, *valid_payloads])
        ],
    )

    expected = [(text, None, True) for text in expected_errors] + [
        (text, 10.0, False) for text in valid_payloads
    ]
    assert_same_rows(decode(messages).select("payload", "amount", "corrupt"), expected)
    rejected_df = (
        validate(messages, "payload").where("NOT accepted").select("payload", "errors")
    )
    assert_same_rows(
        rejected_df, [(text, errors) for text, (errors, _) in expected_errors.items()]
    )
    dead_letters_df = dead_letters(decode(messages)).select("payload", "reason")
    assert_same_rows(
        dead_letters_df,
        [(text, reason) for text, (_, reason) in expected_errors.items()],
    )


def test_defaults_apply_to_absent_keys_only(spark):
    bodies = [
        payload(without=("step", "isfraud")),
        payload(without=("amount", "type"), isfraud=None),
        "[]",
        None,
    ]
    validated_df = validate(
        make_df(
            spark,
            "api_requests",
            [make_request(n, body) for n, body in enumerate(bodies)],
        )
    )
    expected = [
        (0, True, 1, 0, [], ["step", "isfraud"]),
        (1, False, 3, None, ["type", "amount", "isfraud"], []),
        (2, False, None, None, ["body"], []),
        (3, False, None, None, ["body"], []),
    ]
    assert_same_rows(
        validated_df.select(
            "request_id", "accepted", "step", "isfraud", "errors", "defaulted"
        ),
        expected,
    )


def test_published_payments_round_trip(spark, tmp_path):
    payments = [
        made_up.make_payment(1, **dict.fromkeys(PAYMENT_COLUMNS)),
        made_up.make_payment(
            2,
            amount=NAN,
            oldbalanceorg=-INF,
            newbalanceorig=5e-324,
            oldbalancedest=0.1 + 0.2,
        ),
        made_up.make_payment(
            2**62, type="", nameorig=' "a"\\\n\0', namedest="店😀", step=-(2**31)
        ),
    ]
    data_dir = made_up.write_tables(tmp_path, payments=payments)
    published = intake.publish_transactions(spark, data_dir)
    assert_same_rows(
        published.drop("payload", "n_keys"),
        [tuple(row.values())[:-1] for row in payments],
    )
    assert_same_rows(
        intake.encode_messages(spark, data_dir),
        published.select("transaction_id", "payload"),
    )
    for row in published.collect():
        assert (list(json.loads(row.payload)), row.n_keys) == (
            [field.key for field in PAYMENT_FIELDS],
            11,
        )


def test_replayed_history_matches_well_formed_lines(spark, awkward_data):
    replayed = intake.replay_history(spark, awkward_data)
    expected = run_sql(intake.CSV_SCAN_SQL, awkward_data).drop_columns("file_name")
    assert_same_rows(replayed.drop("payload"), expected)
    assert_same_rows(
        [tuple(json.loads(row.payload).values()) for row in replayed.collect()],
        expected,
    )
