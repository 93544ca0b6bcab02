"""SQL fragments for projections over dozens of columns.

Every `Column` operation is a call into the JVM, so building the plan for a wide feature table takes
about a second with the Column API but only a few milliseconds with a single `selectExpr`.
"""

from __future__ import annotations

import json

import numpy as np
from numpy.typing import ArrayLike

from wattloom.functions.numbers import DECIMAL_PATTERN


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return a hex-encoded SQL string literal that is unaffected by quotes, backslashes or parser settings."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def double_array_literal(values: ArrayLike) -> str:
    """Return a SQL array constant (nested for a matrix) that stays a single plan node regardless of its length."""
    array = np.asarray(values, dtype=float)
    return f"from_json('{json.dumps(array.tolist())}', '{'array<' * array.ndim}double{'>' * array.ndim}')"


def finite_double_sql(name: str, is_text: bool = False) -> str:
    """Return SQL that casts the column to a finite double or null. String columns must match `DECIMAL_PATTERN`."""
    cast_expr = f"try_cast({quoted(name)} AS DOUBLE)"
    format_check = f"{quoted(name)} RLIKE r'{DECIMAL_PATTERN}' AND " if is_text else ""
    return f"IF({format_check}abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
