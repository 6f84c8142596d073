-- One fact for each city and poll time, that with the smallest id; facts without a key all stay.
SELECT * FROM fact_weather_readings
QUALIFY city_id IS NULL OR updated_at IS NULL
     OR row_number() OVER (PARTITION BY city_id, updated_at ORDER BY reading_id) = 1
