-- One row per joined reading and fired heat, wind or visibility rule.
WITH e AS (
  SELECT f.reading_id, c.city_name, f.reading_time, f.temperature, f.wind_speed, f.visibility
  FROM fact_weather_readings f
  JOIN dim_city c ON f.city_id = c.city_id
  JOIN dim_weather_condition w ON f.condition_id = w.condition_id
)
SELECT reading_id, city_name, reading_time, 'high_temperature' AS alert_type, temperature::DOUBLE AS value FROM e WHERE temperature > 35
UNION ALL
SELECT reading_id, city_name, reading_time, 'high_wind', wind_speed::DOUBLE FROM e WHERE wind_speed > 10
UNION ALL
SELECT reading_id, city_name, reading_time, 'low_visibility', visibility::DOUBLE FROM e WHERE visibility < 3000
