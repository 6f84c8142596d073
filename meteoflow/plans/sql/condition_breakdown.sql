-- Rows per city name and weather description.
SELECT c.city_name, w.description AS weather_desc, count(*)::BIGINT AS count
FROM fact_weather_readings f
JOIN dim_city c ON f.city_id = c.city_id
JOIN dim_weather_condition w ON f.condition_id = w.condition_id
WHERE c.city_name IS NOT NULL AND w.description IS NOT NULL
GROUP BY 1, 2
