"""Scalar column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so that it counts as missing, never as a value.

    In Spark NaN is larger than every number and turns means into NaN; treating
    it as missing keeps one bad price from marking every product premium.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: ColumnOrName, floating: bool = False) -> Column:
    """NULL, or NaN for floating-point columns."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def round_money(c: ColumnOrName, scale: int = 2) -> Column:
    """Round to ``scale`` decimal places, halves away from zero."""
    return F.round(_col(c), scale)


def standardize(x: ColumnOrName, mean: ColumnOrName, std: ColumnOrName) -> Column:
    """(x - mean) / std; NULL rather than an error when std is 0 or NULL."""
    return F.try_divide(_col(x) - _col(mean), _col(std))


def differs_by(a: ColumnOrName, b: ColumnOrName, tol: float = 0.01) -> Column:
    """True when |a - b| is strictly above ``tol``; NULL when an operand is."""
    return F.abs(_col(a) - _col(b)) > F.lit(tol)


def null_safe_differs(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Exact inequality where NULL equals NULL and NULL differs from a value."""
    return ~_col(a).eqNullSafe(_col(b))


def month_shift(period: ColumnOrName, months: int) -> Column:
    """The ``YYYY-MM`` period ``months`` calendar months later (or earlier)."""
    first_day = F.to_date(F.concat(_col(period), F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first_day, months), "yyyy-MM")


# A number written with '.' or ',' as the decimal separator, optional sign.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"


def parse_decimal_text(c: ColumnOrName) -> Column:
    """Read a price typed as text: spaces trimmed, '.' or ',' as separator.

    NULL when the text is NULL, empty or not a plain decimal number.
    """
    text = F.trim(_col(c))
    normalized = F.regexp_replace(text, ",", ".")
    return F.when(text.rlike(_DECIMAL_TEXT),
                  normalized.try_cast("decimal(38,10)").cast("double"))
