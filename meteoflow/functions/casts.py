"""Casting JSON leaves read as text into typed columns.

A leaf parsed with a string schema holds the literal text of a JSON number,
the unquoted value of a JSON string, or NULL when absent. These helpers give
both the typed value and a flag saying whether a present leaf failed to cast,
which the reject rules use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare NaN or Infinity token is copied back as quoted text by the JSON
# reader; the quotes are stripped so it casts like its unquoted form.
_INTEGER_TEXT = r"\A-?[0-9]+\z"
# The cast also takes Java literals such as 20d; they are no numbers here.
_JAVA_LITERAL = r"[0-9.][dDfF]\s*\z"

# Wide enough for any integer field plus a fractional part to round.
_DECIMAL = "decimal(38,18)"


def clean_text(text: Column) -> Column:
    """The leaf text with quotes around a bare NaN or Infinity token removed."""
    return F.btrim(text, F.lit('"'))


def is_nan_text(text: Column) -> Column:
    """True when the leaf is a NaN in any spelling; NaN counts as a missing value."""
    return F.lower(F.trim(clean_text(text))).isin("nan", "+nan", "-nan")


def _as_double(cleaned: Column) -> Column:
    return F.when(~cleaned.rlike(_JAVA_LITERAL), cleaned.try_cast("double"))


def to_double(text: Column) -> Column:
    """Numbers and numeric text as double; NaN and failures as NULL."""
    cleaned = clean_text(text)
    as_double = _as_double(cleaned)
    return F.when(F.isnan(as_double), F.lit(None).cast("double")).otherwise(as_double)


def double_fails(text: Column) -> Column:
    """True when the leaf is present, not NaN, and not a number."""
    cleaned = clean_text(text)
    return text.isNotNull() & _as_double(cleaned).isNull()


def _rounded_decimal(text: Column) -> Column:
    # round() on a decimal is half away from zero: 85.5 -> 86, -2.5 -> -3.
    return F.round(clean_text(text).try_cast(_DECIMAL), 0)


def to_integer(text: Column, dtype: str = "int") -> Column:
    """Integral values, integral text and decimals rounded half away from zero.

    Plain integer text casts directly; only fractional text ("85.6") takes
    the slower exact-decimal path.
    """
    cleaned = clean_text(text)
    return F.coalesce(cleaned.try_cast(dtype), _rounded_decimal(text).try_cast(dtype))


def integer_fails(text: Column, dtype: str = "int") -> Column:
    """True when the leaf is present, not NaN, and not an integer after rounding."""
    return text.isNotNull() & to_integer(text, dtype).isNull() & ~is_nan_text(text)


def is_integer_text(text: Column) -> Column:
    """A JSON integer or the text of one (no fraction, no exponent)."""
    return text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def is_integral(text: Column, dtype: str = "int") -> Column:
    """Present and equal to a whole number that fits the type (800, "800", 800.0)."""
    as_decimal = clean_text(text).try_cast(_DECIMAL)
    return (
        text.isNotNull()
        & as_decimal.isNotNull()
        & (as_decimal == F.round(as_decimal, 0))
        & as_decimal.try_cast(dtype).isNotNull()
    )


def integral_value(text: Column, dtype: str = "int") -> Column:
    """The leaf as a whole number of the given type (NULL when it is not integral)."""
    return clean_text(text).try_cast(_DECIMAL).try_cast(dtype)
