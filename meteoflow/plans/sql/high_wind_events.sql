-- Stored readings with wind_speed > 10.
SELECT c.city_name, f.wind_speed, f.reading_time
FROM fact_weather_readings f
JOIN dim_city c ON f.city_id = c.city_id
JOIN dim_weather_condition w ON f.condition_id = w.condition_id
WHERE f.wind_speed > 10
