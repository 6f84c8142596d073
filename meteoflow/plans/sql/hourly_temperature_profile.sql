-- Temperature statistics per city id and UTC hour of day.
WITH e AS (
  SELECT f.*, c.city_name FROM fact_weather_readings f
  JOIN dim_city c ON f.city_id = c.city_id
  JOIN dim_weather_condition w ON f.condition_id = w.condition_id
)
SELECT city_id, max(city_name) AS city_name, hour(reading_time)::INTEGER AS hour_utc,
       count(temperature)::BIGINT AS readings,
       round_even(sum(temperature::DECIMAL(38,10)) / count(temperature), 2)::DOUBLE AS avg_temp,
       round_even(stddev_samp(temperature) * 100, 0) / 100 AS std_dev
FROM e WHERE reading_time IS NOT NULL GROUP BY city_id, hour(reading_time)
