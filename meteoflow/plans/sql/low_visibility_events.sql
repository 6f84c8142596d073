-- Stored readings with visibility < 3000.
SELECT c.city_name, f.visibility, f.reading_time
FROM fact_weather_readings f
JOIN dim_city c ON f.city_id = c.city_id
JOIN dim_weather_condition w ON f.condition_id = w.condition_id
WHERE f.visibility < 3000
