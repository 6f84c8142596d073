"""Display text: one-decimal numbers, title case, identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(col: Column) -> Column:
    """Fixed one-decimal text rounding the exact binary value (28.25 -> '28.2').

    DecimalFormat('0.0') rounds half to even on the binary value, as
    Python's '{:.1f}' does, and adds no thousands separators.
    """
    return F.call_function("format_number", col.cast("double"), F.lit("0.0"))


def shortest_number(col: Column) -> Column:
    """A double in its shortest round-trip decimal text, such as '11.0'."""
    return col.cast("double").cast("string")


def title_case(col: Column) -> Column:
    """Every run of letters starts upper case and continues lower case.

    Any non-letter starts a new run: 'sand/dust whirls' -> 'Sand/Dust Whirls'.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def uuid_from(*cols: Column) -> Column:
    """A stable lower-case 8-4-4-4-12 hex id from the md5 of the given values."""
    digest = F.md5(F.concat_ws("\u001f", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def json_string(col: Column) -> Column:
    """A string as a quoted, escaped JSON string literal."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)
