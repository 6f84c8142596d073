"""Whole-document JSON expressions: validity, top-level fields as sent, rebuilding.

Spark's JSON reader turns a number into a value and back into text, which
rewrites `85.0` or a long fraction. To keep every value as it was sent,
`sent_fields` first puts quotes around the numbers, so that the reader takes
them as text, and marks what was quoted before. Control characters serve as
marks: valid JSON has none of them in its text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meteoflow.functions import casts
from meteoflow.functions.labels import json_string

_ID_ONLY = StructType([StructField("id", StringType()), StructField("_corrupt_record", StringType())])
_TEXTS = "map<string, string>"

#: Marks for an escaped backslash, an escaped quote, any other backslash, and the ends of a string.
_MARKS = {"\\\\": "\u0001", '\\"': "\u0002", "\\": "\u0003"}
_OPEN, _CLOSE = "\u0004", "\u0005"
_STRING = f"{_OPEN}[^{_CLOSE}]*{_CLOSE}"


def _replaced(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def is_one_value(text: Column) -> Column:
    """True when nothing follows the first JSON value of the text.

    JSON parsers stop after the first value. The text is put in a list before a
    number derived from it: only if the text is one value, however it tries to close
    the list itself, is that number the second element. The tokens NaN and
    Infinity count as numbers here.
    """
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), _replaced(text, [("NaN", "0"), ("Infinity", "0")]), F.lit(","), mark, F.lit("]"))
    return F.coalesce(F.get_json_object(listed, "$[1]") == mark, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text parses as one JSON object, and holds nothing else; names may repeat.

    The reader behind `is_one_value` also takes single quotes and control
    characters in strings: once proper strings are gone, no quote may be left.
    """
    rest = F.regexp_replace(_replaced(text, [("\\\\", ""), ('\\"', "")]), r'"[^"\x00-\x1F]*"', "")
    proper = F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & ~rest.rlike("[\"']")
    return F.coalesce(proper, F.lit(False)) & is_one_value(text)


def integral_id(text: Column) -> Column:
    """The document's `id` as bigint when it is a JSON integer or its text."""
    leaf = F.from_json(text, _ID_ONLY, {"columnNameOfCorruptRecord": "_corrupt_record"})["id"]
    return F.when(casts.is_integer_text(leaf), leaf.try_cast("bigint"))


def _as_sent(value: Column) -> Column:
    """The JSON text of a value read from a marked document."""
    literal = [(mark, f"\\u{ord(mark):04x}") for mark in (*_MARKS.values(), _OPEN, _CLOSE)]
    # The reader writes the marks inside objects and lists as \u0001 and so on.
    marked = _replaced(value, [(text, mark) for mark, text in literal])
    bare = _replaced(marked, [('"', ""), (_OPEN, '"'), (_CLOSE, '"')])
    return F.coalesce(_replaced(bare, [(mark, text) for text, mark in _MARKS.items()]), F.lit("null"))


def sent_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as an array of (key, value), each value its JSON text as sent.

    Of a repeated name the last field counts. Space between the parts of an object or list is not kept.
    """
    strings = F.regexp_replace(_replaced(text, _MARKS.items()), '"([^"]*)"', f"{_OPEN}$1{_CLOSE}")
    quoted = F.regexp_replace(strings, f"{_STRING}|-?[0-9][-+.0-9eE]*", '"$0"')
    read = F.map_entries(F.from_json(quoted, _TEXTS, {"allowUnquotedControlChars": "true"}))
    fields = F.transform(read, lambda e: F.struct(_plain_name(_as_sent(e["key"])).alias("key"), _as_sent(e["value"]).alias("value")))
    return _once(fields, lambda all_fields: _once(F.transform(all_fields, lambda f: f["key"]), lambda names: F.when(
        F.size(F.array_distinct(names)) == F.size(names), all_fields,
    ).otherwise(F.filter(all_fields, lambda f, i: F.array_position(F.reverse(names), f["key"]) == F.size(names) - i))))


def _once(value: Column, use) -> Column:
    """use(value), with the value computed once however often it occurs there."""
    return F.get(F.transform(F.array(value), use), 0)


def _plain_name(quoted: Column) -> Column:
    """A field's name without quotes and escapes."""
    read = F.get(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"), 0)
    return F.when(F.contains(quoted, F.lit("\\")), read).otherwise(F.btrim(quoted, F.lit('"')))


def json_object(fields: Column) -> Column:
    """The JSON object of an array of (key, value), each value a JSON text; fields in order of their names."""
    written = F.transform(F.array_sort(fields), lambda f: F.concat(json_string(f["key"]), F.lit(":"), f["value"]))
    return F.concat(F.lit("{"), F.array_join(written, ","), F.lit("}"))


def with_field(text: Column, name: str, json_value: Column) -> Column:
    """The document with one top-level field set (replaced if present), all others as sent."""
    others = F.filter(sent_fields(text), lambda f: f["key"] != F.lit(name))
    return json_object(F.concat(others, F.array(F.struct(F.lit(name).alias("key"), json_value.alias("value")))))
