-- Age of each city's newest stored poll at the newest poll time, and staleness.
WITH latest AS (
  SELECT city_id, max(updated_at) AS latest_poll FROM fact_weather_readings
  WHERE city_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY city_id
),
ref AS (SELECT max(updated_at) AS as_of FROM fact_weather_readings)
SELECT c.city_id, c.city_name, l.latest_poll,
       (epoch_us(ref.as_of) - epoch_us(l.latest_poll)) / 3.6e9 AS age_hours,
       coalesce((epoch_us(ref.as_of) - epoch_us(l.latest_poll)) / 3.6e9 > 3.0, true) AS stale
FROM dim_city c LEFT JOIN latest l ON c.city_id = l.city_id, ref
