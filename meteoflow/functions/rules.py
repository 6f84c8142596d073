"""Thresholds of the road-operations rules.

Three rule sets coexist on purpose: the history report flags heat, wind and
visibility; the city status turns red on heat or wind only; the alert list
adds humidity. All comparisons are strict and a NULL value fires nothing.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.functions.labels import one_decimal, shortest_number


@dataclass(frozen=True)
class Rule:
    order: int
    alert_type: str
    measure: str
    above: bool
    threshold: float
    in_history: bool
    turns_red: bool

    def fires(self, value: Column) -> Column:
        """The strict comparison; NULL for a NULL value, which every caller treats as not fired.

        Kept as a bare comparison so that filters on it reach the Parquet scan.
        """
        return value > F.lit(self.threshold) if self.above else value < F.lit(self.threshold)


HIGH_TEMPERATURE = 35.0
HIGH_WIND = 10.0
LOW_VISIBILITY = 3000.0
HIGH_HUMIDITY = 85.0

RULES = (
    Rule(1, "high_temperature", "temperature", True, HIGH_TEMPERATURE, True, True),
    Rule(2, "high_wind", "wind_speed", True, HIGH_WIND, True, True),
    Rule(3, "low_visibility", "visibility", False, LOW_VISIBILITY, True, False),
    Rule(4, "high_humidity", "humidity", True, HIGH_HUMIDITY, False, False),
)

HISTORY_RULES = tuple(r for r in RULES if r.in_history)
STATUS_RULES = tuple(r for r in RULES if r.turns_red)


def alert_message(rule: Rule, city: Column, value: Column) -> Column:
    """The operator-facing text of one fired alert."""
    name = F.concat(F.lit("**"), city, F.lit("**"))
    if rule.alert_type == "high_temperature":
        return F.concat(F.lit("🌡️ "), name, F.lit(" — High temperature ("), one_decimal(value),
                        F.lit("°C). Risk of vehicle overheating."))
    if rule.alert_type == "high_wind":
        return F.concat(F.lit("💨 "), name, F.lit(" — High wind speed ("), shortest_number(value),
                        F.lit(" m/s). Caution for large vehicles."))
    if rule.alert_type == "low_visibility":
        return F.concat(F.lit("🌫️ "), name, F.lit(" — Low visibility ("), one_decimal(value / F.lit(1000.0)),
                        F.lit(" km). Reduced driving safety."))
    return F.concat(F.lit("💧 "), name, F.lit(" — High humidity ("), value.cast("bigint").cast("string"),
                    F.lit("%). Risk of road fog."))
