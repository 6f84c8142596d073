-- Threshold crossings per city name.
SELECT c.city_name, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE f.temperature > 35)::BIGINT AS high_temperature,
       count(*) FILTER (WHERE f.wind_speed > 10)::BIGINT AS high_wind,
       count(*) FILTER (WHERE f.visibility < 3000)::BIGINT AS low_visibility
FROM fact_weather_readings f
JOIN dim_city c ON f.city_id = c.city_id
JOIN dim_weather_condition w ON f.condition_id = w.condition_id
WHERE c.city_name IS NOT NULL GROUP BY c.city_name
