SELECT * REPLACE ('3000-01-01 00:00:00' AS date_end)
FROM weather_archive
WHERE weather_archive.date_end = TIMESTAMP '3000-01-01'
