"""Alert zones against a plain search over all pairs of cities."""

import math
import random
import re

import pytest
from folders import data_folder

from meteoflow.llm import components
from meteoflow.operators import zones
from meteoflow.plans import dashboard


def distance_km(a, b):
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def placed(lat, lon):
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def expected(alerts, places, radius):
    """Rows of (city, rule, type, value, zone, cities, peak), found by visiting neighbours."""
    rows = []
    for rule in {a[1] for a in alerts}:
        left = {a[0]: a for a in alerts if a[1] == rule}
        while left:
            zone, new = [], [left.pop(min(left))]
            while new:
                city = new.pop()
                zone.append(city)
                if placed(*places[city[0]]):
                    near = [n for n in left if placed(*places[n]) and distance_km(places[city[0]], places[n]) <= radius]
                    new += [left.pop(n) for n in near]
            peak = (min if zone[0][2] == "low_visibility" else max)(z[3] for z in zone)
            rows += [(*z, min(z[0] for z in zone), len(zone), peak) for z in zone]
    return sorted(rows)


@pytest.mark.parametrize("radius", [0, 250, 30000])
def test_zones_equal_a_search_over_all_pairs(spark, radius):
    pick = random.Random(radius)
    centres = [(0, 179.9), (89.5, 0), (-89.9, 60), (48, 11), (50, 14)]
    places = {f"c{i}": (max(-89.95, min(89.95, lat + pick.gauss(0, 3))), (lon + pick.gauss(0, 5) + 180) % 360 - 180)
              for i in range(120) for lat, lon in [pick.choice(centres)]}
    places |= {"chain%02d" % i: (10.0, 20.0 + 2 * i) for i in range(30)}  # about 219 km from one to the next
    places |= {"same a": (1.0, 1.0), "same b": (1.0, 1.0), "none": (None, 3.0), "nan": (float("nan"), 3.0), "out": (91.0, 3.0), "Éire": (53.0, -8.0)}
    alerts = [(name, order, kind, float(pick.randrange(100))) for name in places
              for order, kind in ((1, "high_temperature"), (3, "low_visibility")) if pick.random() < 0.8 or name.startswith("chain")]
    found = zones.alert_zones(
        spark.createDataFrame(alerts, "city_name string, rule_order int, alert_type string, value double"),
        spark.createDataFrame([(n, *p) for n, p in places.items()], "city_name string, latitude double, longitude double"), radius)
    assert sorted(map(tuple, found.collect())) == expected(alerts, places, radius)


def test_job_covers_every_current_alert(spark):
    folder = data_folder("odd")
    alerts = [tuple(r)[:4] for r in dashboard.operational_alerts(spark, folder).collect()]
    places = {r["city_name"]: (r["latitude"], r["longitude"]) for r in dashboard.latest_snapshot(spark, folder).collect()}
    assert alerts
    assert sorted(map(tuple, dashboard.alert_zones(spark, folder).collect())) == expected(alerts, places, 250)


@pytest.mark.parametrize("module", [zones, components])
def test_estimated_sizes_do_not_multiply_in_each_round(spark, capsys, module):
    ids = random.Random(1).sample(range(10**6), 60)
    roots = module.connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert roots.count() == 60 and roots.select("root").distinct().count() == 1
    roots.explain("cost")
    size, unit = re.search(r"sizeInBytes=(\S+) (\w+)", capsys.readouterr().out).groups()
    assert float(size) < 10_000 and unit in ("B", "KiB")
