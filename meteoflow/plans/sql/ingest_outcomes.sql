-- OK or FAIL per poll attempt with the failure reason.
WITH graded AS (
  SELECT *,
    coalesce(status = 200, false)
    AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
    AND coalesce(CASE WHEN json_valid(payload) THEN regexp_full_match(json_extract_string(payload, '$.id'), '-?[0-9]+') END, false) AS ok
  FROM fetched
)
SELECT location, status, updated_at,
       CASE WHEN ok THEN 'OK' ELSE 'FAIL' END AS outcome,
       CASE WHEN ok THEN NULL
            WHEN error IS NOT NULL THEN error
            WHEN status IS NOT NULL AND status <> 200 THEN 'HTTP ' || status
            WHEN status IS NULL THEN 'no response received'
            ELSE 'payload is not a JSON object with an integer id' END AS error
FROM graded
