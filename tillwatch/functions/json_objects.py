"""Strict JSON object parsing with Spark's built-in parser.

``from_json`` ignores trailing content after the first value and cannot distinguish ``{}`` from invalid
JSON. The input is therefore parsed as the first element of an array whose second element is a sentinel. The
sentinel is in that position only if the input was exactly one well-formed value. Its key is randomly
generated, so the input cannot spoof it.

Fields parsed as ``variant`` keep their JSON type and distinguish a null from a missing key. These functions
return SQL strings because they are applied to every field of a record.
"""

import uuid
from collections.abc import Iterable, Mapping

from tillwatch.functions.columns import sql_let

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'misfit')"
)
_FOUND, _ENDED = (f"k{uuid.uuid4().hex[-12:]}" for _ in range(2))


def _parse_envelope(json_col: str, field_types: Mapping[str, str]) -> str:
    fields_ddl = ", ".join(
        f"{key} {sql_type}"
        for key, sql_type in {**field_types, _ENDED: "boolean"}.items()
    )
    wrapped = f"""concat('{{"{_FOUND}":[', {json_col}, ',{{"{_ENDED}":true}}]}}')"""
    return f"from_json({wrapped}, '{_FOUND} array<struct<{fields_ddl}>>, misfit string', {_JSON_OPTIONS})"


def _has_nonstandard_infinity(json_col: str) -> str:
    """Check for an unquoted +INF, -INF or +Infinity, which Spark's parser accepts as numbers."""
    has_unquoted_inf = (
        rf"""regexp_replace({json_col}, r'"(?:[^"\\]++|\\.)*+"', '') RLIKE r'INF|\+I'"""
    )
    return f"((contains({json_col}, 'INF') OR contains({json_col}, '+I')) AND {has_unquoted_inf})"


def bind_json_object(
    json_col: str, field_types: Mapping[str, str], name: str, body: str
) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to the JSON object parsed from ``json_col``.

    ``field_types`` maps the keys to parse to their SQL types. The object is null unless the input is exactly one
    JSON object. Binding it with lambdas parses the input once and stops Spark from compiling the rules for a
    dozen fields into a single method, which would be too large for the JVM to optimize.
    """
    envelope = f"{name}_envelope"
    # Spark reports a syntax error inside a value like a type mismatch. Reparsing with no fields tells them apart.
    is_well_formed = f"{envelope}.misfit IS NULL OR {_parse_envelope(json_col, {})}.{_FOUND} IS NOT NULL"
    is_single_value = (
        f"size({envelope}.{_FOUND}) = 2 AND get({envelope}.{_FOUND}, 1).{_ENDED}"
    )
    parsed = f"if({is_single_value} AND ({is_well_formed}) AND NOT {_has_nonstandard_infinity(json_col)}, {envelope}.{_FOUND}[0], NULL)"
    return sql_let(
        envelope, _parse_envelope(json_col, field_types), sql_let(name, parsed, body)
    )


def needs_type_check(name: str, double_fields: Iterable[str]) -> str:
    """Check whether the typed parse is unreliable, so the object's JSON types must be inspected.

    This is the case on a type mismatch, or if any of ``double_fields`` is infinite, because the parser also
    coerces strings like "+INF" to infinity.
    """
    infinity_checks = [
        f"abs({name}.{key}) <=> double('Infinity')" for key in double_fields
    ]
    return f"({' OR '.join([f'{name}_envelope.misfit IS NOT NULL', *infinity_checks])})"


def is_present(field: str) -> str:
    """Check whether the field is present and not a JSON null."""
    return f"({field} IS NOT NULL AND NOT is_variant_null({field}))"


def has_json_type(field: str, *type_names: str) -> str:
    """Check whether the field's type is one of ``type_names``, given as Spark type names such as ``STRING``."""
    type_list = ", ".join(f"'{type_name}'" for type_name in type_names)
    return f"substring_index(schema_of_variant({field}), '(', 1) IN ({type_list})"


def is_number(field: str) -> str:
    """Check whether the field is a JSON number, or a quoted or unquoted NaN or infinity."""
    is_non_finite = f"string({field}) IN ('NaN', 'Infinity', '-Infinity')"
    return f"({has_json_type(field, 'BIGINT', 'DECIMAL', 'DOUBLE')} OR {is_non_finite})"


def strict_cast(field: str, sql_type: str) -> str:
    """Cast the field to ``sql_type`` if its JSON type is compatible without coercion, otherwise return null."""
    type_checks = {
        "int": has_json_type(field, "BIGINT"),
        "bigint": has_json_type(field, "BIGINT"),
        "double": is_number(field),
        "boolean": has_json_type(field, "BOOLEAN"),
        "string": "true",
    }
    return f"if({type_checks[sql_type]}, try_cast({field} AS {sql_type}), NULL)"
