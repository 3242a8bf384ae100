WITH chained AS (
    SELECT *,
           lead(date_start, 1, TIMESTAMP '3000-01-01') OVER (PARTITION BY airport_dk ORDER BY date_start) AS new_end
    FROM weather_archive
)
SELECT * EXCLUDE (new_end) REPLACE (strftime(new_end, '%Y-%m-%d %H:%M:%S') AS date_end),
       new_end <> chained.date_end AS repaired
FROM chained
