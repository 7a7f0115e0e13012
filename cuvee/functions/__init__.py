"""Column expressions shared by the operators."""

from cuvee.functions.columns import (
    differs_by,
    is_missing,
    month_shift,
    nan_to_null,
    null_safe_differs,
    parse_decimal_text,
    round_money,
    standardize,
)

__all__ = [
    "differs_by",
    "is_missing",
    "month_shift",
    "nan_to_null",
    "null_safe_differs",
    "parse_decimal_text",
    "round_money",
    "standardize",
]
