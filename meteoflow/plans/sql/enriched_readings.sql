-- Stored readings joined to both dimensions; unmatched facts drop out.
SELECT f.*, c.city_name, c.country, w.main AS weather_main, w.description AS weather_desc
FROM fact_weather_readings f
JOIN dim_city c ON f.city_id = c.city_id
JOIN dim_weather_condition w ON f.condition_id = w.condition_id
