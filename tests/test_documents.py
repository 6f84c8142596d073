"""Documents as a whole: what counts as one, and values that stay as they were sent."""

import json
import random
from decimal import Decimal

import pytest

from meteoflow.functions.documents import integral_id, is_json_object, sent_fields, with_field
from pyspark.sql import functions as F

# Invented documents with numbers, escapes and repeated names that a reader might rewrite.
ODD = [
    '{"id": 7.0, "temp": 85.0, "text": "85", "long": 0.1234567890123456789012345678901234567890, "big": 123456789012345678901234567890}',
    '{"wind": {"speed": 5.00, "speed": 6.10, "unit": "m\\/s \\"x\\" \\\\"}, "list": [1.0, "2.0", null, {"a": 1E+5}], "none": null}',
    '{"name": "a\\u00e9\\n\\t", "n\\u0061me": "b", "日本": "\\u65e5 本", "k\\"ey": -0.50, "a": 1, "a": 2.0, "ok": true}',
    '{}', '  {"a":{}}\n', '{"digits in text 12.50": "1.50 \\\\", "e": "\\\\\\\\"}',
]
NO_OBJECTS = ['{"a":1}] x }', '{"a":1} x }', '{"a":1', "{'a':1}", '[{"a":1}]', '{"a":1},{"b":2}', '{"a":1},0] x }', '', ' ', 'null', '{"a":01}',
              '{"a":"\\q"}', '{"a":"x\ty"}', None]


def exact(text):
    """The value of a JSON text with every number as it is written; of repeated names the last counts."""
    return json.loads(text, parse_float=lambda t: ("number", t), parse_int=lambda t: ("number", t))


def rows(spark, texts, *columns):
    return spark.createDataFrame([(t,) for t in texts], "t string").select("t", *columns).collect()


def test_values_stay_as_sent(spark):
    for text, fields in rows(spark, ODD, sent_fields(F.col("t"))):
        assert {k: exact(v) for k, v in fields} == exact(text), text
        assert len(fields) == len(exact(text))


def random_value(pick, depth=0):
    kind = pick.randrange(8 if depth < 3 else 5)
    if kind == 0:
        return pick.choice(["1.0", "-0.0", "1e-7", "100", str(Decimal(pick.getrandbits(120)) / 10 ** 20), "true", "null"])
    if kind < 5:
        return json.dumps("".join(pick.choice('ab1. "\\/\né日{}[],:\u007f') for _ in range(pick.randrange(9))), ensure_ascii=pick.random() < 0.5)
    if kind < 7:
        return "{" + ", ".join(f'"{pick.choice("abcde")}{i}" : {random_value(pick, depth + 1)}' for i in range(pick.randrange(4))) + "}"
    return "[" + ",".join(random_value(pick, depth + 1) for _ in range(pick.randrange(4))) + "]"


def test_setting_a_field_leaves_random_documents_as_they_are(spark):
    pick = random.Random(4)
    texts = ["{" + ",".join(f'"f{i}":{random_value(pick)}' for i in range(pick.randrange(6))) + "}" for _ in range(400)]
    for text, changed, valid in rows(spark, texts, with_field(F.col("t"), "f0", F.lit('"new"')), is_json_object(F.col("t"))):
        assert valid and exact(changed) == {**exact(text), "f0": "new"}, text


@pytest.mark.parametrize("texts, expected", [(ODD + ['{"a":NaN}'], True), (NO_OBJECTS, False)])
def test_one_object_and_nothing_else_is_a_document(spark, texts, expected):
    assert {t: v for t, v in rows(spark, texts, is_json_object(F.col("t")))} == dict.fromkeys(texts, expected)


def test_an_id_is_an_integer_or_its_text(spark):
    texts = ['{"id": 7}', '{"id": "7"}', '{"id": 7.0}', '{"id": true}', '{"id": null}', '{}', '{"id": 1, "id": 2}']
    assert [r[1] for r in rows(spark, texts, integral_id(F.col("t")))] == [7, 7, None, None, None, None, 2]
