"""Validation and typing of raw documents, including deliberately broken ones."""

import datetime as dt
import json

from documents import CLEAR_DAY, doc, envelope
from pyspark.sql import functions as F

from meteoflow.functions import casts
from meteoflow.operators import parse


def parsed(spark, docs):
    return {r["_airbyte_ab_id"]: r for r in parse.parse_documents(envelope(spark, docs)).collect()}


def base(**extra):
    return doc(7, "Delta", "10:00", "10:01", CLEAR_DAY, 20.0, 50, 1000, 3.0, **extra)


def with_main(**fields):
    d = base()
    d["main"].update(fields)
    return d


def test_integer_fields_round_half_away_from_zero(spark):
    rows = parsed(spark, [with_main(humidity="85"), with_main(humidity=85.0), with_main(humidity=85.6), with_main(humidity=84.5)])
    assert [rows[f"r000{i}"]["humidity"] for i in range(4)] == [85, 85, 86, 85]
    assert all(r["reason"] is None for r in rows.values())


def test_numeric_text_and_missing_leaves(spark):
    d = with_main(temp="21.5")
    del d["wind"]["deg"]
    d["wind"]["gust"] = None
    r = parsed(spark, [d])["r0000"]
    assert r["reason"] is None and r["temperature"] == 21.5 and r["wind_deg"] is None and r["wind_gust"] is None


def test_nan_counts_as_missing(spark):
    # The bare NaN token is not strict JSON; it is made up for the test.
    text = json.dumps(base()).replace('"temp": 20.0', '"temp": NaN')
    r = parsed(spark, [text, with_main(temp="NaN")])
    assert r["r0000"]["reason"] is None and r["r0000"]["temperature"] is None
    assert r["r0001"]["reason"] is None and r["r0001"]["temperature"] is None


def test_rejects_name_the_first_failed_check(spark):
    no_updated = base()
    del no_updated["updatedAt"]
    no_id = base()
    del no_id["id"]
    docs = [
        '{"id": 7, "name": "Delta", "main": {"temp": 1',  # truncated on purpose
        no_id,
        base(id="7a"),
        no_updated,
        base(weather=[]),
        with_main(temp="x"),
        with_main(temp=""),
        with_main(humidity="N/A"),
        "[1, 2]",
        base(id=7.5),
    ]
    reasons = [parsed(spark, docs)[f"r{i:04d}"]["reason"] for i in range(len(docs))]
    assert reasons == [
        "_airbyte_data is not a JSON object",
        "id is not an integer",
        "id is not an integer",
        "updatedAt is not an ISO-8601 date-time",
        "weather[0].id is missing or not integral",
        "main.temp does not cast to double",
        "main.temp does not cast to double",
        "main.humidity does not cast to int",
        "_airbyte_data is not a JSON object",
        "id is not an integer",
    ]


def test_valid_plus_rejected_is_everything(spark):
    raw = envelope(spark, [base(), base(weather=[]), "not json"])
    p = parse.parse_documents(raw)
    assert parse.extract_readings(p).count() + parse.observation_rejects(p).count() == 3


def test_first_weather_element_only_and_text_ids(spark):
    two = base(id="7")
    two["weather"].append({"id": 501, "main": "Rain", "description": "moderate rain", "icon": "10d"})
    r = parsed(spark, [two])["r0000"]
    assert (r["city_id"], r["condition_id"], r["description"]) == (7, 800, "clear sky")


def test_structural_mismatch_is_a_missing_field(spark):
    r = parsed(spark, [base(clouds="cloudy")])["r0000"]
    assert r["reason"] is None and r["cloud_coverage"] is None


def test_times_are_utc_whatever_the_session_zone(spark):
    offsets = [base(updatedAt="2024-03-10T04:30:00.123+02:00"), base(updatedAt="2024-03-10 02:30:00.123"),
               base(updatedAt="2024-03-10T02:30:00.123456Z"), base(dt=1710037800)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = parsed(spark, offsets)
            expected = dt.datetime(2024, 3, 10, 2, 30, 0, 123000)
            assert [rows[f"r000{i}"]["updated_at"] for i in range(3)] == [expected] * 3
            assert rows["r0003"]["reading_time"] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_names_are_kept_as_sent(spark):
    first, second = base(), base()
    first["name"], second["name"] = "Kyōto ", "東京"
    r = parsed(spark, [first, second])
    assert r["r0000"]["city_name"] == "Kyōto " and r["r0001"]["city_name"] == "東京"


def test_json_is_parsed_once(spark):
    p = parse.extract_readings(parse.parse_documents(envelope(spark, [base()])))
    plan = p._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert p.filter(F.col("temperature") > 0).count() == 1


def test_epoch_outside_the_timestamp_range_is_rejected(spark):
    r = parsed(spark, [base(dt=10**15)])["r0000"]
    assert r["reason"] == "dt does not cast to bigint" and r["reading_time"] is None


def test_extreme_values_do_not_abort_a_mean(spark):
    from meteoflow.functions.numbers import exact_mean

    df = spark.createDataFrame([(1e300,), (1.0,), (None,)], "t DOUBLE")
    assert df.agg(exact_mean(df["t"], 2)).first()[0] == 5e299
    small = spark.createDataFrame([(24.12,), (24.13,)], "t DOUBLE")
    assert small.agg(exact_mean(small["t"], 2)).first()[0] == 24.12


def test_java_literals_and_trailing_line_breaks_are_no_numbers(spark):
    texts = ["20", "20.5", "1e3", "20d", "20f", "5\n", "x", None]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        casts.to_double(F.col("t")).alias("d"), casts.double_fails(F.col("t")).alias("f"), casts.is_integer_text(F.col("t")).alias("i")).collect()
    assert [r["d"] for r in rows] == [20.0, 20.5, 1000.0, None, None, 5.0, None, None]
    assert [r["f"] for r in rows] == [False, False, False, True, True, False, True, False]
    assert [r["i"] for r in rows] == [True, False, False, False, False, False, False, False]


def test_text_after_a_document_makes_it_invalid(spark):
    from meteoflow.functions.documents import is_json_object

    good = json.dumps(base())
    # Deliberately broken texts, made up for the test.
    texts = [good, f" {good} \n", f"{good} stray", f"{good}{good}", f"{good},{good}", f"{good}]", "[1]", "{", None]
    raw = envelope(spark, [base()]).limit(1).crossJoin(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    raw = raw.select(F.col("i").cast("string").alias("_airbyte_ab_id"), "_airbyte_emitted_at", F.col("text").alias("_airbyte_data"))
    valid = {int(r["_airbyte_ab_id"]) for r in parse.parse_documents(raw).collect() if r["reason"] is None}
    objects = {int(r[0]) for r in raw.filter(is_json_object(F.col("_airbyte_data"))).collect()}
    assert valid == objects == {0, 1}
