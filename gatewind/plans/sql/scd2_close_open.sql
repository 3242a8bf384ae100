WITH batch AS (SELECT airport_dk, date_start AS next_start FROM ${weather_history}),
matched AS (
    SELECT weather_archive.*, if(date_end = TIMESTAMP '3000-01-01', next_start, NULL) AS new_end
    FROM weather_archive
    ASOF LEFT JOIN batch ON batch.airport_dk = weather_archive.airport_dk AND date_start < next_start
)
SELECT * EXCLUDE (new_end) REPLACE (strftime(coalesce(new_end, date_end), '%Y-%m-%d %H:%M:%S') AS date_end),
       new_end IS NOT NULL AS closed_now
FROM matched
