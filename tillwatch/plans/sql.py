"""Shared DuckDB subqueries and expressions for the queries' SQL definitions. Not executed by any job."""

from tillwatch.schema import (
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_FIELDS,
    PREDICTION_FIELDS,
    Field,
)

PAYMENT_COLUMNS_SQL = ", ".join(PAYMENT_COLUMNS)
NUMERIC_COLUMNS_SQL = ", ".join(NUMERIC_COLUMNS)
SCORABLE = (
    f"coalesce({' AND '.join(f'isfinite({name})' for name in NUMERIC_COLUMNS)}, false)"
)
DECIMAL_REGEX = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def to_utc(expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def day(expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({to_utc(expr)} AS DATE)"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def finite_sum(expr: str) -> str:
    """Return SQL that sums the finite values, defaulting to 0 if there are none."""
    return f"coalesce(sum({finite_or_null(expr)}), 0)"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def format_dollars(expr: str) -> str:
    """Return SQL that formats an amount as whole dollars with thousands separators, matching the monitor."""
    return rf"'$' || reverse(regexp_replace(reverse(printf('%.0f', {finite_or_null(expr)})), '(\d\d\d)\B', '\1,', 'g'))"


def format_score(expr: str) -> str:
    """Return SQL that formats a score to two decimal places, matching the monitor."""
    return f"printf('%.2f', {finite_or_null(expr)})"


_ARRAYS_BY_LENGTH = {
    "d": ("feature_names", "means", "scales", "b4"),
    "d * 8": ("w1", "w4"),
    "8": ("b1", "bn_gamma", "bn_beta", "bn_mean", "bn_var", "b3"),
    "32": ("w2", "w3"),
    "4": ("b2",),
}
_IS_COMPLETE_MODEL = " AND ".join(
    f"len({name}) = {length} AND list_count({name}) = {length}"
    for length, names in _ARRAYS_BY_LENGTH.items()
    for name in names
)
MODELS = f"""(
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_version DESC) AS age
    FROM (SELECT *, len(feature_names) AS d FROM saved_models) WHERE d > 0 AND {_IS_COMPLETE_MODEL})"""

FEATURE_VALUE = f"""CASE feature {" ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_COLUMNS)}
    WHEN 'type_' || type THEN 1 ELSE 0 END"""
TYPES = "(SELECT coalesce(list(DISTINCT type ORDER BY type), []) AS types FROM payments WHERE type IS NOT NULL)"


def _dense(inputs: str, layer: int) -> str:
    products = f"list_transform({inputs}, lambda v, i: v * w{layer}[(i - 1) * len(b{layer}) + j])"
    return f"list_transform(b{layer}, lambda bias, j: bias + list_sum({products}))"


def scored_sql(source: str, model_filter: str = "age = 1") -> str:
    """Return SQL that scores ``source`` with each matching model, adding layer outputs, ``score`` and ``alert``."""
    layers = (
        f"list_transform(feature_names, lambda feature: {FEATURE_VALUE}) AS x",
        f"list_transform(x, lambda v, i: ({finite_or_null('v')} - means[i]) / scales[i]) AS z",
        f"list_transform({_dense('z', 1)}, lambda s: tanh(s)) AS a",
        "list_transform(a, lambda v, i: bn_gamma[i] * (v - bn_mean[i]) / sqrt(bn_var[i] + 0.001) + bn_beta[i]) AS n",
        f"list_transform({_dense('n', 2)}, lambda s: tanh(s)) AS h",
        f"list_transform({_dense('h', 3)}, lambda s: tanh(s)) AS g",
        f"{_dense('g', 4)} AS r",
        "list_transform(z, lambda v, i: pow(v - r[i], 2)) AS squared_errors",
        f"CASE WHEN {SCORABLE} THEN list_avg(squared_errors) END AS score",
        "coalesce(score > 0.05, false) AS alert",
    )
    query = f"(SELECT * FROM {source} JOIN {MODELS} ON {model_filter})"
    for layer in layers:
        query = f"(SELECT *, {layer} FROM {query})"
    return f"(WITH layered AS MATERIALIZED {query} SELECT * FROM layered)"


def _parse_json_objects(table: str, column: str) -> str:
    document = f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END"
    return f"(SELECT *, {document} AS document FROM {table})"


def json_kind(field: Field) -> str:
    """Return SQL for the JSON type of a field in ``document``, which is null if the key is absent."""
    return f"json_type(document, '$.{field.key}')"


def _json_text(field: Field) -> str:
    return f"json_extract_string(document, '$.{field.key}')"


def _is_json_number(field: Field) -> str:
    non_finite = f"{_json_text(field)} IN ('NaN', 'Infinity', '-Infinity')"
    return f"({json_kind(field)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {non_finite})"


def _decode_payload_sql(table: str, fields: tuple[Field, ...]) -> str:
    def decode_field(field: Field) -> str:
        type_checks = {
            "int": f"{json_kind(field)} IN ('BIGINT', 'UBIGINT')",
            "double": _is_json_number(field),
            "boolean": f"{json_kind(field)} = 'BOOLEAN'",
            "string": "true",
        }
        return f"CASE WHEN {type_checks[field.type]} THEN TRY_CAST({_json_text(field)} AS {field.type}) END AS {field.name}"

    return f"(SELECT *, {', '.join(map(decode_field, fields))} FROM {_parse_json_objects(table, 'payload')})"


INCOMING = _decode_payload_sql("raw_messages", PAYMENT_FIELDS)
DISTINCT_INCOMING = _decode_payload_sql(
    "(SELECT DISTINCT * FROM raw_messages)", PAYMENT_FIELDS
)
PREDICTIONS = _decode_payload_sql("prediction_messages", PREDICTION_FIELDS)
DISTINCT_PREDICTIONS = _decode_payload_sql(
    "(SELECT DISTINCT * FROM prediction_messages)", PREDICTION_FIELDS
)
SCORED_PAYMENTS = scored_sql("payments")
SCORED_INCOMING = scored_sql(INCOMING)


def validate_requests_sql(table: str, column: str) -> str:
    """Return SQL that parses the JSON in ``column`` using the API request rules and adds an ``accepted`` flag."""

    def coerce_field(field: Field) -> str:
        json_type = json_kind(field)
        raw_value = _json_text(field)
        if field.type == "string":
            return f"CASE WHEN {json_type} = 'VARCHAR' THEN {raw_value} END"
        number = f"""CASE WHEN {json_type} = 'BOOLEAN' THEN CAST(CAST({raw_value} = 'true' AS INT) AS VARCHAR)
            WHEN {_is_json_number(field)} OR regexp_full_match({raw_value}, {DECIMAL_REGEX}) THEN trim({raw_value}) END"""
        if field.type == "double":
            return f"TRY_CAST({number} AS DOUBLE)"
        return f"""CASE WHEN {json_type} IS NULL THEN {int(field.name == "step")}
            WHEN TRY_CAST({number} AS DECIMAL(38, 18)) % 1 = 0 THEN TRY_CAST({number} AS BIGINT) END"""

    select_list = ", ".join(
        f"{coerce_field(field)} AS {field.name}" for field in PAYMENT_FIELDS
    )
    accepted = " AND ".join(f"{name} IS NOT NULL" for name in PAYMENT_COLUMNS)
    return f"(SELECT *, {accepted} AS accepted FROM (SELECT *, {select_list} FROM {_parse_json_objects(table, column)}))"


REQUESTS = validate_requests_sql("api_requests", "body")
ACCEPTED_REQUESTS = (
    f"(SELECT request_id, {PAYMENT_COLUMNS_SQL} FROM {REQUESTS} WHERE accepted)"
)

HISTORY_CELLS = r"""(
    WITH exports AS (SELECT * FROM history_lines WHERE file_name LIKE '%.csv' AND folder IN ('primary', 'fallback'))
    SELECT file_name, line_no, line_text,
           CASE WHEN len(parts) = 11 AND array_to_string(parts, ',') = line_text THEN list_transform(parts,
               lambda part: nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, ''))
           END AS cells
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS parts
        FROM exports WHERE line_no > 1 AND line_text != '' AND folder = (SELECT max(folder) FROM exports)))"""


def _cell(field: Field) -> str:
    return f"cells[{PAYMENT_FIELDS.index(field) + 1}]"


def bad_cell(field: Field) -> str:
    """Return a SQL predicate that is true if the field's CSV cell is non-empty and invalid for its type."""
    cell = _cell(field)
    type_checks = {
        "int": rf"regexp_full_match({cell}, ' *[+-]?\d+ *') AND TRY_CAST({cell} AS INT) IS NOT NULL",
        "double": f"regexp_full_match({cell}, {DECIMAL_REGEX})",
        "string": "true",
    }
    return f"({cell} IS NOT NULL AND NOT ({type_checks[field.type]}))"


HISTORY = f"""(
    SELECT file_name, {", ".join(f"TRY_CAST({_cell(f)} AS {f.type}) AS {f.name}" for f in PAYMENT_FIELDS)}
    FROM {HISTORY_CELLS} WHERE cells IS NOT NULL AND NOT ({" OR ".join(map(bad_cell, PAYMENT_FIELDS))}))"""

ALERT_LOG = f"(SELECT * REPLACE ({to_utc('created_at')} AS created_at) FROM fraud_logs)"
IS_ALERTED = "coalesce(transaction_id IN (SELECT transaction_id FROM fraud_logs WHERE is_predicted_fraud), false)"


def fit_scaler_sql(source: str) -> str:
    """Return SQL that computes each feature's mean and scale over the normal rows of ``source``."""
    return f"""(
    WITH seen AS MATERIALIZED (SELECT type, isfraud, {NUMERIC_COLUMNS_SQL} FROM {source}),
    listed AS (
        SELECT list_concat({list(NUMERIC_COLUMNS)}, list(DISTINCT 'type_' || type ORDER BY 'type_' || type)) AS features
        FROM seen WHERE type IS NOT NULL),
    features AS (SELECT unnest(features) AS feature, generate_subscripts(features, 1) - 1 AS place FROM listed)
    SELECT feature AS feature_name, CAST(place AS INT) AS feature_index, count(*) AS n_rows, avg(v) AS mean,
           CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS scale
    FROM (SELECT *, {FEATURE_VALUE} AS v FROM seen, features WHERE isfraud = 0 AND {SCORABLE}) GROUP BY ALL)"""
