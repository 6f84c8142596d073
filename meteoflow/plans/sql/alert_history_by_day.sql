-- Cities per UTC day, and how many had each alert on their latest values of that day.
WITH readings AS (
  SELECT city_name, CAST(reading_time AS DATE) AS day, temperature, wind_speed, visibility, humidity,
         row_number() OVER (ORDER BY reading_time, updated_at NULLS FIRST, city_id, reading_id) AS age
  FROM fact_weather_readings
  JOIN dim_city USING (city_id)
  SEMI JOIN dim_weather_condition USING (condition_id)
  WHERE reading_time IS NOT NULL AND city_name IS NOT NULL
), latest AS (
  SELECT day, city_name,
         arg_max(temperature, age) AS temperature, arg_max(wind_speed, age) AS wind_speed,
         arg_max(visibility, age) AS visibility, arg_max(humidity, age) AS humidity
  FROM readings GROUP BY day, city_name
)
SELECT day, count(*) AS cities,
       count(*) FILTER (WHERE temperature > 35) AS high_temperature,
       count(*) FILTER (WHERE wind_speed > 10) AS high_wind,
       count(*) FILTER (WHERE visibility < 3000) AS low_visibility,
       count(*) FILTER (WHERE humidity > 85) AS high_humidity
FROM latest GROUP BY day
