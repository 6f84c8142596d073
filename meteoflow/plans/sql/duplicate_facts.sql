-- Stored keys held by more than one fact row.
SELECT city_id, updated_at, count(*)::BIGINT AS copies
FROM fact_weather_readings
WHERE city_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
