-- Facts the star join drops, with which dimension is missing.
SELECT reading_id, city_id, condition_id,
       CASE WHEN NOT has_city AND NOT has_cond THEN 'both' WHEN NOT has_city THEN 'city' ELSE 'condition' END AS missing
FROM (
  SELECT f.reading_id, f.city_id, f.condition_id,
         EXISTS (SELECT 1 FROM dim_city c WHERE c.city_id = f.city_id) AS has_city,
         EXISTS (SELECT 1 FROM dim_weather_condition w WHERE w.condition_id = f.condition_id) AS has_cond
  FROM fact_weather_readings f
) WHERE NOT (has_city AND has_cond)
