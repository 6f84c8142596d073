-- Each trimmed location entry with its first geocoding candidate.
WITH best AS (
  SELECT location, arg_min(lat, candidate_rank) AS lat, arg_min(lon, candidate_rank) AS lon
  FROM gazetteer GROUP BY location
),
t AS (SELECT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location FROM locations)
SELECT t.location,
       CASE WHEN b.location IS NOT NULL AND t.location <> '' THEN b.lat END AS lat,
       CASE WHEN b.location IS NOT NULL AND t.location <> '' THEN b.lon END AS lon,
       CASE WHEN b.location IS NOT NULL AND t.location <> '' THEN 'OK' ELSE 'FAIL' END AS outcome
FROM t LEFT JOIN best b ON t.location = b.location
