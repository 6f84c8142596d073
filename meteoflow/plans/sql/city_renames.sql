-- Stored cities whose name the next load would replace.
WITH src AS (
  SELECT *, coalesce(CASE WHEN json_valid(_airbyte_data) THEN json_type(_airbyte_data) END = 'OBJECT', false) AS ok_json FROM raw_weather
),
leaf AS (
  SELECT _airbyte_ab_id, _airbyte_emitted_at, _airbyte_data, ok_json,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.id') END AS t_id,
    CASE WHEN ok_json THEN json_type(_airbyte_data, '$.id') END AS y_id,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.updatedAt') END AS t_updated,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.weather[0].id') END AS t_cond,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.name') END AS city_name,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.sys.country') END AS country,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.weather[0].main') END AS main,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.weather[0].description') END AS description,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.weather[0].icon') END AS icon,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.dt') END AS t_reading_time,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.temp') END AS t_temperature,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.feels_like') END AS t_feels_like,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.temp_min') END AS t_temp_min,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.temp_max') END AS t_temp_max,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.humidity') END AS t_humidity,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.pressure') END AS t_pressure,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.sea_level') END AS t_sea_level,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.main.grnd_level') END AS t_ground_level,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.wind.speed') END AS t_wind_speed,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.wind.deg') END AS t_wind_deg,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.wind.gust') END AS t_wind_gust,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.visibility') END AS t_visibility,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.clouds.all') END AS t_cloud_coverage,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.coord.lat') END AS t_latitude,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.coord.lon') END AS t_longitude,
    CASE WHEN ok_json THEN json_extract_string(_airbyte_data, '$.timezone') END AS t_timezone_offset
  FROM src
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_id, '-?[0-9]+') THEN try_cast(t_id AS BIGINT) END AS city_id,
    CASE WHEN regexp_full_match(t_updated, '\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2})?(\.\d+)?([Zz]|[+-]\d{2}(:?\d{2})?)?')
         THEN date_trunc('millisecond', timezone('UTC', try_cast(
              CASE WHEN regexp_matches(substr(t_updated, 11), '[+-]|[Zz]$') THEN t_updated ELSE t_updated || 'Z' END AS TIMESTAMPTZ)))
    END AS updated_at,
    try_cast(t_cond AS DECIMAL(38,18)) AS d_cond,
    try_cast(round(try_cast(t_reading_time AS DECIMAL(38,18)), 0) AS BIGINT) AS reading_time_v,
    CASE WHEN isnan(try_cast(t_temperature AS DOUBLE)) THEN NULL ELSE try_cast(t_temperature AS DOUBLE) END AS temperature_v,
    CASE WHEN isnan(try_cast(t_feels_like AS DOUBLE)) THEN NULL ELSE try_cast(t_feels_like AS DOUBLE) END AS feels_like_v,
    CASE WHEN isnan(try_cast(t_temp_min AS DOUBLE)) THEN NULL ELSE try_cast(t_temp_min AS DOUBLE) END AS temp_min_v,
    CASE WHEN isnan(try_cast(t_temp_max AS DOUBLE)) THEN NULL ELSE try_cast(t_temp_max AS DOUBLE) END AS temp_max_v,
    try_cast(round(try_cast(t_humidity AS DECIMAL(38,18)), 0) AS INTEGER) AS humidity_v,
    try_cast(round(try_cast(t_pressure AS DECIMAL(38,18)), 0) AS INTEGER) AS pressure_v,
    try_cast(round(try_cast(t_sea_level AS DECIMAL(38,18)), 0) AS INTEGER) AS sea_level_v,
    try_cast(round(try_cast(t_ground_level AS DECIMAL(38,18)), 0) AS INTEGER) AS ground_level_v,
    CASE WHEN isnan(try_cast(t_wind_speed AS DOUBLE)) THEN NULL ELSE try_cast(t_wind_speed AS DOUBLE) END AS wind_speed_v,
    try_cast(round(try_cast(t_wind_deg AS DECIMAL(38,18)), 0) AS INTEGER) AS wind_deg_v,
    CASE WHEN isnan(try_cast(t_wind_gust AS DOUBLE)) THEN NULL ELSE try_cast(t_wind_gust AS DOUBLE) END AS wind_gust_v,
    try_cast(round(try_cast(t_visibility AS DECIMAL(38,18)), 0) AS INTEGER) AS visibility_v,
    try_cast(round(try_cast(t_cloud_coverage AS DECIMAL(38,18)), 0) AS INTEGER) AS cloud_coverage_v,
    CASE WHEN isnan(try_cast(t_latitude AS DOUBLE)) THEN NULL ELSE try_cast(t_latitude AS DOUBLE) END AS latitude_v,
    CASE WHEN isnan(try_cast(t_longitude AS DOUBLE)) THEN NULL ELSE try_cast(t_longitude AS DOUBLE) END AS longitude_v,
    try_cast(round(try_cast(t_timezone_offset AS DECIMAL(38,18)), 0) AS INTEGER) AS timezone_offset_v
  FROM leaf
),
checked AS (
  SELECT *,
    CASE
      WHEN NOT ok_json THEN '_airbyte_data is not a JSON object'
      WHEN city_id IS NULL THEN 'id is not an integer'
      WHEN updated_at IS NULL THEN 'updatedAt is not an ISO-8601 date-time'
      WHEN d_cond IS NULL OR d_cond <> round(d_cond, 0) OR try_cast(d_cond AS INTEGER) IS NULL THEN 'weather[0].id is missing or not integral'
      WHEN (t_reading_time IS NOT NULL AND lower(trim(t_reading_time)) <> 'nan' AND try_cast(round(try_cast(t_reading_time AS DECIMAL(38,18)), 0) AS BIGINT) IS NULL) THEN 'dt does not cast to bigint'
      WHEN (t_temperature IS NOT NULL AND try_cast(t_temperature AS DOUBLE) IS NULL) THEN 'main.temp does not cast to double'
      WHEN (t_feels_like IS NOT NULL AND try_cast(t_feels_like AS DOUBLE) IS NULL) THEN 'main.feels_like does not cast to double'
      WHEN (t_temp_min IS NOT NULL AND try_cast(t_temp_min AS DOUBLE) IS NULL) THEN 'main.temp_min does not cast to double'
      WHEN (t_temp_max IS NOT NULL AND try_cast(t_temp_max AS DOUBLE) IS NULL) THEN 'main.temp_max does not cast to double'
      WHEN (t_humidity IS NOT NULL AND lower(trim(t_humidity)) <> 'nan' AND try_cast(round(try_cast(t_humidity AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'main.humidity does not cast to int'
      WHEN (t_pressure IS NOT NULL AND lower(trim(t_pressure)) <> 'nan' AND try_cast(round(try_cast(t_pressure AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'main.pressure does not cast to int'
      WHEN (t_sea_level IS NOT NULL AND lower(trim(t_sea_level)) <> 'nan' AND try_cast(round(try_cast(t_sea_level AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'main.sea_level does not cast to int'
      WHEN (t_ground_level IS NOT NULL AND lower(trim(t_ground_level)) <> 'nan' AND try_cast(round(try_cast(t_ground_level AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'main.grnd_level does not cast to int'
      WHEN (t_wind_speed IS NOT NULL AND try_cast(t_wind_speed AS DOUBLE) IS NULL) THEN 'wind.speed does not cast to double'
      WHEN (t_wind_deg IS NOT NULL AND lower(trim(t_wind_deg)) <> 'nan' AND try_cast(round(try_cast(t_wind_deg AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'wind.deg does not cast to int'
      WHEN (t_wind_gust IS NOT NULL AND try_cast(t_wind_gust AS DOUBLE) IS NULL) THEN 'wind.gust does not cast to double'
      WHEN (t_visibility IS NOT NULL AND lower(trim(t_visibility)) <> 'nan' AND try_cast(round(try_cast(t_visibility AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'visibility does not cast to int'
      WHEN (t_cloud_coverage IS NOT NULL AND lower(trim(t_cloud_coverage)) <> 'nan' AND try_cast(round(try_cast(t_cloud_coverage AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'clouds.all does not cast to int'
      WHEN (t_latitude IS NOT NULL AND try_cast(t_latitude AS DOUBLE) IS NULL) THEN 'coord.lat does not cast to double'
      WHEN (t_longitude IS NOT NULL AND try_cast(t_longitude AS DOUBLE) IS NULL) THEN 'coord.lon does not cast to double'
      WHEN (t_timezone_offset IS NOT NULL AND lower(trim(t_timezone_offset)) <> 'nan' AND try_cast(round(try_cast(t_timezone_offset AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL) THEN 'timezone does not cast to int'
    END AS reason
  FROM typed
),
valid AS (
  SELECT _airbyte_ab_id, _airbyte_emitted_at, _airbyte_data,
    make_timestamp(reading_time_v * 1000000) AS reading_time, updated_at, city_id,
    try_cast(d_cond AS INTEGER) AS condition_id,
    temperature_v AS temperature, feels_like_v AS feels_like, temp_min_v AS temp_min, temp_max_v AS temp_max,
    humidity_v AS humidity, pressure_v AS pressure, sea_level_v AS sea_level, ground_level_v AS ground_level,
    wind_speed_v AS wind_speed, wind_deg_v AS wind_deg, wind_gust_v AS wind_gust, visibility_v AS visibility,
    cloud_coverage_v AS cloud_coverage,
    city_name, latitude_v AS latitude, longitude_v AS longitude, country, timezone_offset_v AS timezone_offset,
    main, description, icon
  FROM checked WHERE reason IS NULL
),
winners AS (
  SELECT city_id, arg_max({'n': city_name, 'u': updated_at}, {'u': updated_at, 'a': _airbyte_ab_id}) AS w FROM valid GROUP BY city_id
)
SELECT d.city_id, d.city_name AS stored_name, w.w.n AS new_name, w.w.u AS new_updated_at
FROM dim_city d JOIN winners w ON d.city_id = w.city_id WHERE d.city_name IS DISTINCT FROM w.w.n
