"""Small observation documents built for the tests (invented values)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from meteoflow.schemas import ENVELOPE


def doc(city_id, name, dt_text, updated, condition, temp, humidity, pressure, wind, gust=None, visibility=None, **extra):
    """One observation document on 2024-01-01 (times as HH:MM)."""
    cond_id, main, desc, icon = condition
    observed = dt.datetime(2024, 1, 1, *map(int, dt_text.split(":")), tzinfo=dt.timezone.utc)
    d = {
        "id": city_id,
        "name": name,
        "timezone": 3600,
        "dt": int(observed.timestamp()),
        "updatedAt": f"2024-01-01T{updated}:00.000Z",
        "coord": {"lat": 6.5, "lon": 3.4},
        "sys": {"country": "AA"},
        "weather": [{"id": cond_id, "main": main, "description": desc, "icon": icon}],
        "main": {"temp": temp, "feels_like": temp + 2, "temp_min": temp - 1, "temp_max": temp + 1,
                 "humidity": humidity, "pressure": pressure, "sea_level": pressure, "grnd_level": pressure - 4},
        "wind": {"speed": wind, "deg": 200},
        "clouds": {"all": 5},
    }
    if gust is not None:
        d["wind"]["gust"] = gust
    if visibility is not None:
        d["visibility"] = visibility
    d.update(extra)
    return d


CLEAR_DAY = (800, "Clear", "clear sky", "01d")
CLEAR_NIGHT = (800, "Clear", "clear sky", "01n")
RAIN = (500, "Rain", "light rain", "10d")
DUST = (731, "Dust", "sand/dust whirls", "50d")

GOLDEN = [
    doc(1, "Alpha", "10:00", "10:01", CLEAR_DAY, 30.0, 60, 1010, 4.0, 6.0, 2500),
    doc(1, "Alpha", "11:00", "11:01", CLEAR_DAY, 36.0, 50, 1012, 11.0),
    doc(2, "Beta", "10:00", "10:01", RAIN, 20.0, 80, 1000, 2.0, None, 8000),
    doc(2, "Beta", "10:00", "10:06", DUST, 28.25, 90, 1001, 3.0, None, 9000),
    doc(3, "Gamma", "19:00", "19:01", CLEAR_NIGHT, 35.0, 85, 1020, 10.0, 12.0, 3000),
]


def envelope(spark: SparkSession, docs, start: int = 0, emitted: str = "2024-01-02 00:00:00"):
    """Raw envelope rows: record ids r<n>, one emit time, JSON text (or raw text)."""
    rows = []
    for i, d in enumerate(docs, start=start):
        text = d if isinstance(d, str) else json.dumps(d)
        rows.append((f"r{i:04d}", dt.datetime.fromisoformat(emitted), text))
    return spark.createDataFrame(rows, ENVELOPE)
