"""Helpers for building query plans."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Catalyst inlines a column's definition into every filter that references it. A generator blocks
    that inlining while still allowing predicate pushdown on the other columns.
    """
    return F.explode(F.array(expr))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row."""
    return F.inline(F.array(struct))


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Aggregating an empty array passes the initial value directly to the finish lambda.
    """
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def collection_literal(value: list | dict, sql_type: str) -> Column:
    """Return a list or dict as a single constant expression, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)
