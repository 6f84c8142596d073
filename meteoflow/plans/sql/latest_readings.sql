-- Newest known value of key measures per city name.
WITH e AS (
  SELECT f.*, c.city_name, w.description AS weather_desc FROM fact_weather_readings f
  JOIN dim_city c ON f.city_id = c.city_id
  JOIN dim_weather_condition w ON f.condition_id = w.condition_id
)
SELECT city_name,
  arg_max(temperature, {'a': reading_time IS NOT NULL, 'b': coalesce(reading_time, TIMESTAMP '1970-01-01'), 'c': updated_at IS NOT NULL, 'd': coalesce(updated_at, TIMESTAMP '1970-01-01'), 'e': city_id IS NOT NULL, 'f': coalesce(city_id, 0), 'v': temperature}) FILTER (WHERE temperature IS NOT NULL) AS temperature,
  arg_max(feels_like, {'a': reading_time IS NOT NULL, 'b': coalesce(reading_time, TIMESTAMP '1970-01-01'), 'c': updated_at IS NOT NULL, 'd': coalesce(updated_at, TIMESTAMP '1970-01-01'), 'e': city_id IS NOT NULL, 'f': coalesce(city_id, 0), 'v': feels_like}) FILTER (WHERE feels_like IS NOT NULL) AS feels_like,
  arg_max(humidity, {'a': reading_time IS NOT NULL, 'b': coalesce(reading_time, TIMESTAMP '1970-01-01'), 'c': updated_at IS NOT NULL, 'd': coalesce(updated_at, TIMESTAMP '1970-01-01'), 'e': city_id IS NOT NULL, 'f': coalesce(city_id, 0), 'v': humidity}) FILTER (WHERE humidity IS NOT NULL) AS humidity,
  arg_max(weather_desc, {'a': reading_time IS NOT NULL, 'b': coalesce(reading_time, TIMESTAMP '1970-01-01'), 'c': updated_at IS NOT NULL, 'd': coalesce(updated_at, TIMESTAMP '1970-01-01'), 'e': city_id IS NOT NULL, 'f': coalesce(city_id, 0), 'v': weather_desc}) FILTER (WHERE weather_desc IS NOT NULL) AS weather_desc,
  arg_max(wind_speed, {'a': reading_time IS NOT NULL, 'b': coalesce(reading_time, TIMESTAMP '1970-01-01'), 'c': updated_at IS NOT NULL, 'd': coalesce(updated_at, TIMESTAMP '1970-01-01'), 'e': city_id IS NOT NULL, 'f': coalesce(city_id, 0), 'v': wind_speed}) FILTER (WHERE wind_speed IS NOT NULL) AS wind_speed,
  arg_max(reading_time, {'a': reading_time IS NOT NULL, 'b': coalesce(reading_time, TIMESTAMP '1970-01-01'), 'c': updated_at IS NOT NULL, 'd': coalesce(updated_at, TIMESTAMP '1970-01-01'), 'e': city_id IS NOT NULL, 'f': coalesce(city_id, 0), 'v': reading_time}) FILTER (WHERE reading_time IS NOT NULL) AS reading_time
FROM e WHERE city_name IS NOT NULL GROUP BY city_name
