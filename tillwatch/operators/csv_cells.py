"""Validation rules for lines of the CSV history, shared by parsing and error reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import sql_let, evaluate_once
from tillwatch.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tillwatch.schema import PAYMENT_FIELDS, Field

# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers allow cells of any length.
_CELL_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,"]*+(?:"[^,"]*+"[^,"]*+)*+),'
_NUMBER_PATTERNS = {"int": INTEGER_PATTERN, "double": DECIMAL_PATTERN}

# Fast path: nearly all lines have no quotes and only simple number formats, so one regex match validates them.
_PLAIN_CELLS = {
    "int": r"\d{0,9}+",
    "double": r"(?:-?\d++\.?\d*+)?+",
    "string": r'[^,"]*+',
}
_PLAIN_LINE = (
    r"\A" + ",".join(_PLAIN_CELLS[field.type] for field in PAYMENT_FIELDS) + r"\r?\z"
)
_IS_PLAIN = f"line_text RLIKE r'{_PLAIN_LINE}'"


def _split_cells_sql() -> str:
    """Build SQL that splits ``line_text`` into unquoted cells, or returns null if its quoting is malformed."""
    line = r"regexp_replace(line_text, r'\r\z', '')"
    raw_cells = f"regexp_extract_all(concat({line}, ','), r'{_CELL_PATTERN}')"
    unquoted = """if(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return sql_let(
        "raw",
        raw_cells,
        f"if(array_join(raw, ',') = {line}, transform(raw, cell -> {unquoted}), NULL)",
    )


def _cell_sql(field: Field) -> str:
    return f"get(cells, {PAYMENT_FIELDS.index(field)})"


def _parse_errors_sql() -> str:
    """Build SQL that lists the parse errors in a line's ``cells`` as (``field``, ``found``) structs."""
    cell_checks = []
    for field in PAYMENT_FIELDS:
        if field.type != "string":
            cell = _cell_sql(field)
            pattern = _NUMBER_PATTERNS[field.type]
            is_valid = f"{cell} = '' OR {cell} RLIKE r'{pattern}' AND try_cast({cell} AS {field.type}) IS NOT NULL"
            cell_checks.append(
                f"if({is_valid}, NULL, struct('{field.name}' AS field, {cell} AS found))"
            )
    line_error = "array(struct('line' AS field, line_text AS found))"
    cell_errors = (
        f"filter(array({', '.join(cell_checks)}), problem -> problem IS NOT NULL)"
    )
    return f"if(size(cells) = {len(PAYMENT_FIELDS)}, {cell_errors}, {line_error})"


def parse_payments(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the eleven typed fields, dropping malformed lines. Empty cells become null."""
    validated_cells = sql_let(
        "cells", _split_cells_sql(), f"if(size({_parse_errors_sql()}) = 0, cells, NULL)"
    )
    cells_df = lines.withColumn(
        "cells",
        evaluate_once(
            F.expr(f"if({_IS_PLAIN}, split(line_text, ','), {validated_cells})")
        ),
    )
    # The cast ignores any trailing carriage return left by the fast path.
    typed_columns = [
        f"try_cast(nullif({_cell_sql(field)}, '') AS {field.type}) AS {field.name}"
        for field in PAYMENT_FIELDS
    ]
    return cells_df.where("cells IS NOT NULL").selectExpr(
        "* EXCEPT (line_text, cells)", *typed_columns
    )


def find_parse_errors(lines: DataFrame) -> DataFrame:
    """Return one row per structurally malformed line (``field`` is 'line') or invalid numeric cell."""
    errors = F.inline(F.expr(sql_let("cells", _split_cells_sql(), _parse_errors_sql())))
    return lines.where(f"NOT {_IS_PLAIN}").select("*", errors).drop("line_text")
