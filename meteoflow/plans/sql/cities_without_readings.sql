-- Dimension cities that no fact row refers to.
SELECT c.city_id, c.city_name, c.country FROM dim_city c
WHERE NOT EXISTS (SELECT 1 FROM fact_weather_readings f WHERE f.city_id = c.city_id)
