-- Location, temperature and first description of each successful poll.
WITH ok AS (
  SELECT location, json_extract_string(payload, '$.main.temp') AS t,
         json_extract_string(payload, '$.weather[0].description') AS description
  FROM fetched
  WHERE coalesce(status = 200, false)
    AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
)
SELECT location, CASE WHEN isnan(try_cast(t AS DOUBLE)) THEN NULL ELSE try_cast(t AS DOUBLE) END AS temperature, description
FROM ok
