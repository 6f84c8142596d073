-- Mean humidity, pressure and visibility per city name, one decimal.
WITH e AS (
  SELECT f.*, c.city_name FROM fact_weather_readings f
  JOIN dim_city c ON f.city_id = c.city_id
  JOIN dim_weather_condition w ON f.condition_id = w.condition_id
)
SELECT city_name,
       round_even(sum(humidity::DECIMAL(28,10)) / count(humidity), 1)::DOUBLE AS avg_humidity,
       round_even(sum(pressure::DECIMAL(28,10)) / count(pressure), 1)::DOUBLE AS avg_pressure,
       round_even(sum(visibility::DECIMAL(28,10)) / count(visibility), 1)::DOUBLE AS avg_visibility
FROM e WHERE city_name IS NOT NULL GROUP BY city_name
