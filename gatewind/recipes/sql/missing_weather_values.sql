-- The raw layer already requires all the other columns that staging does.
SELECT *, 'icao_code' AS column_name FROM raw_weather WHERE icao_code IS NULL
