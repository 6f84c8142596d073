-- Readings and temperature range and mean per city id and UTC day.
WITH e AS (
  SELECT f.*, c.city_name FROM fact_weather_readings f
  JOIN dim_city c ON f.city_id = c.city_id
  JOIN dim_weather_condition w ON f.condition_id = w.condition_id
)
SELECT city_id, max(city_name) AS city_name, CAST(reading_time AS DATE) AS day, count(*)::BIGINT AS readings,
       round_even(min(temperature) * 100, 0) / 100 AS min_temp,
       round_even(max(temperature) * 100, 0) / 100 AS max_temp,
       round_even(sum(temperature::DECIMAL(38,10)) / count(temperature), 2)::DOUBLE AS avg_temp
FROM e WHERE reading_time IS NOT NULL GROUP BY city_id, CAST(reading_time AS DATE)
