-- Temperature statistics per city name, rounded half to even.
WITH e AS (
  SELECT f.*, c.city_name FROM fact_weather_readings f
  JOIN dim_city c ON f.city_id = c.city_id
  JOIN dim_weather_condition w ON f.condition_id = w.condition_id
)
SELECT city_name,
       count(temperature)::BIGINT AS readings,
       round_even(sum(temperature::DECIMAL(28,10)) / count(temperature), 2)::DOUBLE AS avg_temp,
       round_even(min(temperature) * 100, 0) / 100 AS min_temp,
       round_even(max(temperature) * 100, 0) / 100 AS max_temp,
       round_even(stddev_samp(temperature) * 100, 0) / 100 AS std_dev
FROM e WHERE city_name IS NOT NULL GROUP BY city_name
