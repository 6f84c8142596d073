-- Row counts of the raw source and the warehouse tables.
SELECT 'raw_weather' AS table_name, count(*)::BIGINT AS row_count FROM raw_weather
UNION ALL SELECT 'dim_city', count(*)::BIGINT FROM dim_city
UNION ALL SELECT 'dim_weather_condition', count(*)::BIGINT FROM dim_weather_condition
UNION ALL SELECT 'fact_weather_readings', count(*)::BIGINT FROM fact_weather_readings
