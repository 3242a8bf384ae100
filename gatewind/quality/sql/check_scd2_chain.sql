WITH chained AS (
    SELECT airport_dk, date_start,
           date_end AS stored_end,
           date_end = TIMESTAMP '3000-01-01' AS is_open,
           lead(date_start) OVER (PARTITION BY airport_dk ORDER BY date_start) AS next_start
    FROM weather_archive
)
SELECT airport_dk, date_start,
       strftime(stored_end, '%Y-%m-%d %H:%M:%S') AS date_end,
       next_start,
       CASE WHEN stored_end <= date_start THEN 'inverted'
            WHEN is_open AND next_start IS NOT NULL THEN 'open_not_last'
            WHEN stored_end > next_start THEN 'overlap'
            WHEN stored_end < next_start THEN 'gap'
            WHEN next_start IS NULL AND NOT is_open THEN 'last_not_open'
       END AS problem
FROM chained
WHERE problem IS NOT NULL
