"""Jobs over a folder of tables.

Every function here takes a SparkSession and the folder holding the input
tables (``raw_weather``, ``dim_city``, ``dim_weather_condition``,
``fact_weather_readings``, ``staging``, ``locations``, ``gazetteer``,
``fetched``) and returns a DataFrame. Jobs that write take the place to
write as an argument, or create a fresh folder under the session's
``spark.checkpoint.dir``.
"""
