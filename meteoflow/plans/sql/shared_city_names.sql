-- Names held by several city ids.
SELECT city_name, count(*)::BIGINT AS city_count, list_sort(list(city_id)) AS city_ids
FROM dim_city WHERE city_name IS NOT NULL
GROUP BY city_name HAVING count(*) > 1
