-- Stored readings with temperature > 35.
SELECT c.city_name, f.temperature, f.reading_time
FROM fact_weather_readings f
JOIN dim_city c ON f.city_id = c.city_id
JOIN dim_weather_condition w ON f.condition_id = w.condition_id
WHERE f.temperature > 35
