WITH clocks AS (
    SELECT format('{:02d}{:02d}', elapsed // 60, elapsed % 60) AS clock, least(elapsed, 1439)::INT AS minute_of_day
    FROM range(1441) day(elapsed)
)
SELECT dep_time, minute_of_day FROM raw_flights LEFT JOIN clocks ON clock = trim(dep_time, ' ')
