-- Wind statistics per city name.
WITH e AS (
  SELECT f.*, c.city_name FROM fact_weather_readings f
  JOIN dim_city c ON f.city_id = c.city_id
  JOIN dim_weather_condition w ON f.condition_id = w.condition_id
)
SELECT city_name,
       round_even(sum(wind_speed::DECIMAL(28,10)) / count(wind_speed), 2)::DOUBLE AS avg_wind,
       round_even(max(wind_speed) * 100, 0) / 100 AS max_wind,
       round_even(sum(wind_gust::DECIMAL(28,10)) / count(wind_gust), 2)::DOUBLE AS avg_gust
FROM e WHERE city_name IS NOT NULL GROUP BY city_name
