-- Every dimension city with country and coordinates.
SELECT city_name, country, latitude, longitude FROM dim_city
