"""Streams equal their batch form, whatever the batching, also after a restart."""

from folders import data_folder
from oracle import rows
from pyspark.sql import functions as F

from meteoflow.operators import ingest, latest, loading, operations, parse, reports
from meteoflow.operators.star import enriched_readings, operations_feed
from meteoflow.streaming import alerts, current_state, extreme_events, warehouse_load


def split_into_files(df, folder, column, cuts):
    """Write df as one Parquet file per range of `column`, latest range first.

    NULLs go with the lowest range, so every row lands in exactly one file.
    """
    bounds = [None, *cuts, None]
    pieces = list(zip(bounds[:-1], bounds[1:]))[::-1]
    for i, (lo, hi) in enumerate(pieces):
        part = df
        if lo is not None:
            part = part.filter(F.col(column) >= lo)
        if hi is not None:
            below = F.col(column) < hi
            part = part.filter(below | F.col(column).isNull() if lo is None else below)
        part.coalesce(1).write.mode("append").parquet(folder)
    return len(pieces)


def key_set(df):
    return sorted((r["city_id"], str(r["updated_at"])) for r in df.select("city_id", "updated_at").collect())


def test_stream_load_equals_batch_and_restarts_cleanly(spark, tmp_path):
    # Newest emit times first, so older documents keep arriving after newer ones.
    folder = data_folder("sf0.01")
    raw = spark.read.parquet(f"{folder}/raw_weather.parquet")
    source = str(tmp_path / "raw")
    split_into_files(raw, source, "_airbyte_emitted_at", ["2025-07-25", "2025-08-05", "2025-08-20"])
    store = warehouse_load.warehouse_store(spark, str(tmp_path / "wh"), base=folder)
    checkpoint = str(tmp_path / "ckpt")
    warehouse_load.start_warehouse_load(store, source, checkpoint, max_files_per_trigger=1).awaitTermination()
    added = store.read_appended("fact_weather_readings")
    expected = loading.append_readings(parse.parse_documents(raw), spark.read.parquet(f"{folder}/fact_weather_readings.parquet"))
    assert key_set(added) == key_set(expected)
    assert added.count() == added.select("city_id", "updated_at").distinct().count()
    parsed = parse.parse_documents(raw)
    for name, upsert in (("dim_city", loading.upsert_dim_city), ("dim_weather_condition", loading.upsert_dim_condition)):
        assert rows(store.read(name).toPandas()) == rows(upsert(spark.read.parquet(f"{folder}/{name}.parquet"), parsed).toPandas())
    # A restart over the same files and checkpoint adds nothing.
    warehouse_load.start_warehouse_load(store, source, checkpoint).awaitTermination()
    assert store.read_appended("fact_weather_readings").count() == added.count()
    # A replay of everything under a fresh checkpoint adds nothing either.
    warehouse_load.start_warehouse_load(store, source, str(tmp_path / "ckpt2")).awaitTermination()
    assert store.read_appended("fact_weather_readings").count() == added.count()


def test_stream_current_state_is_independent_of_batching(spark, tmp_path):
    folder = data_folder("odd")
    fetched = spark.read.parquet(f"{folder}/fetched.parquet")
    staging = spark.read.parquet(f"{folder}/staging.parquet")
    source = str(tmp_path / "fetched")
    split_into_files(fetched.withColumn("_h", F.abs(F.hash("location")) % 3), source, "_h", [1, 2])
    store = current_state.state_store(spark, str(tmp_path / "st"), base=folder)
    current_state.start_current_state(store, source, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    got = {r["city_id"]: (r["updated_at"], r["payload"]) for r in current_state.current_collection(store).collect()}
    want = {r["city_id"]: (r["updated_at"], r["payload"]) for r in ingest.upsert_current_state(staging, fetched).collect()}
    assert got == want


def test_stream_alerts_equal_batch_alerts(spark, tmp_path):
    folder = data_folder("odd")
    fact = spark.read.parquet(f"{folder}/fact_weather_readings.parquet")
    cities = spark.read.parquet(f"{folder}/dim_city.parquet")
    conditions = spark.read.parquet(f"{folder}/dim_weather_condition.parquet")
    source = str(tmp_path / "fact")
    split_into_files(fact, source, "updated_at", ["2025-07-01", "2025-07-10"])
    store = alerts.alert_store(spark, str(tmp_path / "al"), cities, conditions)
    from meteoflow.streaming import ONCE

    alerts.start_alerts(store, source, cities, conditions, str(tmp_path / "ckpt"), ONCE, max_files_per_trigger=1).awaitTermination()
    want = operations.operational_alerts(latest.latest_snapshot(operations_feed(fact, cities, conditions, keep_city_id=True)))
    assert rows(alerts.current_alerts(store).toPandas()) == rows(want.toPandas())


def test_stream_extreme_events_equal_batch(spark, tmp_path):
    folder = data_folder("odd")
    fact = spark.read.parquet(f"{folder}/fact_weather_readings.parquet")
    cities = spark.read.parquet(f"{folder}/dim_city.parquet")
    conditions = spark.read.parquet(f"{folder}/dim_weather_condition.parquet")
    source = str(tmp_path / "fact")
    split_into_files(fact, source, "updated_at", ["2025-07-01"])
    out, ckpt = str(tmp_path / "events"), str(tmp_path / "ckpt")
    extreme_events.start_extreme_events(spark, source, cities, conditions, out, ckpt, max_files_per_trigger=1).awaitTermination()
    extreme_events.start_extreme_events(spark, source, cities, conditions, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = reports.extreme_events(enriched_readings(fact, cities, conditions))
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_streams_resume_from_their_checkpoints(spark, tmp_path):
    folder = data_folder("odd")
    fact = spark.read.parquet(f"{folder}/fact_weather_readings.parquet")
    fetched = spark.read.parquet(f"{folder}/fetched.parquet")
    staging = spark.read.parquet(f"{folder}/staging.parquet")
    cities = spark.read.parquet(f"{folder}/dim_city.parquet")
    conditions = spark.read.parquet(f"{folder}/dim_weather_condition.parquet")
    from meteoflow.streaming import ONCE

    fact_dir, polls_dir = str(tmp_path / "fact"), str(tmp_path / "polls")
    late = F.col("updated_at") >= "2025-07-10"
    fact.filter(~late | F.col("updated_at").isNull()).coalesce(1).write.parquet(fact_dir)
    fetched.filter(F.col("location") < "M").coalesce(1).write.parquet(polls_dir)

    alert_store = alerts.alert_store(spark, str(tmp_path / "al"), cities, conditions)
    state = current_state.state_store(spark, str(tmp_path / "st"), base=folder)
    for _ in range(2):
        alerts.start_alerts(alert_store, fact_dir, cities, conditions, str(tmp_path / "ck_al"), ONCE).awaitTermination()
        current_state.start_current_state(state, polls_dir, str(tmp_path / "ck_st")).awaitTermination()
        # The second run picks up only the files added after the first stopped.
        fact.filter(late).coalesce(1).write.mode("append").parquet(fact_dir)
        fetched.filter(~(F.col("location") < "M") | F.col("location").isNull()).coalesce(1).write.mode("append").parquet(polls_dir)
        fact, fetched = fact.limit(0), fetched.limit(0)

    full_fact = spark.read.parquet(f"{folder}/fact_weather_readings.parquet")
    full_polls = spark.read.parquet(f"{folder}/fetched.parquet")
    want = operations.operational_alerts(latest.latest_snapshot(operations_feed(full_fact, cities, conditions, keep_city_id=True)))
    assert rows(alerts.current_alerts(alert_store).toPandas()) == rows(want.toPandas())
    got = {r["city_id"]: (r["updated_at"], r["payload"]) for r in current_state.current_collection(state).collect()}
    expected = {r["city_id"]: (r["updated_at"], r["payload"]) for r in ingest.upsert_current_state(staging, full_polls).collect()}
    assert got == expected


def test_a_batch_writes_only_the_cities_it_touches(spark, tmp_path, monkeypatch):
    # Made-up polls of two cities in a collection of fifty; the state is rewritten after every second batch.
    import datetime as dt

    from meteoflow.schemas import FETCHED, STAGING
    from meteoflow.streaming import state

    for module in (state, current_state):
        monkeypatch.setattr(module, "REWRITE_EVERY", 2)
    when = dt.datetime(2025, 9, 1)
    staging = spark.createDataFrame([(i, when, f'{{"id": {i}, "a": 1.0}}') for i in range(50)], STAGING)
    staging.write.parquet(str(tmp_path / "in" / "staging.parquet"))
    store = current_state.state_store(spark, str(tmp_path / "st"), base=str(tmp_path / "in"))
    merge, seen = current_state.merge_batch(store), []
    batches = [[(7, '{"id": 7, "b": 2.50}', 3), (8, '{"id": 8, "a": 5}', 1)], [(7, '{"id": 7, "b": 1, "c": 1}', 2)],
               [(7, '{"id": 7, "b": 3.0, "d": 0}', 1)], []]
    for number, polls in enumerate(batches):
        rows = [(str(city), 200, text, when + dt.timedelta(hours=hour), None) for city, text, hour in polls]
        merge(spark.createDataFrame(rows, FETCHED), number)
        seen += rows
        assert store.read("merged_cities").count() <= 3
        want = ingest.upsert_current_state(staging, spark.createDataFrame(seen, FETCHED))
        assert sorted(map(tuple, current_state.current_collection(store).collect())) == sorted(map(tuple, want.collect()))
