WITH versions AS (
    SELECT * EXCLUDE (repaired) FROM ${scd2_repair_chain}
    UNION ALL
    SELECT * REPLACE (NULL AS date_end)
    FROM ${dds_weather_full} observed
    ANTI JOIN weather_archive USING (airport_dk, date_start)
),
chained AS (
    SELECT *,
           strftime(
               lead(date_start, 1, TIMESTAMP '3000-01-01') OVER (PARTITION BY airport_dk ORDER BY date_start),
               '%Y-%m-%d %H:%M:%S'
           ) AS new_end
    FROM versions
)
SELECT * EXCLUDE (new_end) REPLACE (new_end AS date_end),
       CASE WHEN chained.date_end IS NULL THEN 'inserted'
            WHEN chained.date_end = new_end THEN 'kept'
            WHEN chained.date_end = '3000-01-01 00:00:00' THEN 'closed'
            ELSE 'shortened' END AS load_action
FROM chained
