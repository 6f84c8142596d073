-- The three warehouse tables are present, with their row counts.
SELECT 'dim_city' AS table_name, true AS present, count(*)::BIGINT AS row_count FROM dim_city
UNION ALL SELECT 'dim_weather_condition', true, count(*)::BIGINT FROM dim_weather_condition
UNION ALL SELECT 'fact_weather_readings', true, count(*)::BIGINT FROM fact_weather_readings
