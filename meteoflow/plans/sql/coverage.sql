-- Joined readings and dimension cities.
SELECT (SELECT count(*) FROM fact_weather_readings f
          JOIN dim_city c ON f.city_id = c.city_id
          JOIN dim_weather_condition w ON f.condition_id = w.condition_id)::BIGINT AS readings,
       (SELECT count(*) FROM dim_city)::BIGINT AS cities
