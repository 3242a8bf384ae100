SELECT measure_name,
       CASE WHEN reading BETWEEN -1000 AND 1000 THEN (floor(reading / 5) * 5)::INT END AS band_start,
       count(*) AS flights,
       avg((cancelled <> 0)::INT) AS cancel_rate,
       avg(delay) AS avg_delay,
       stddev_samp(delay) AS stddev_delay
FROM (
    SELECT *, unnest(['t', 'w_speed', 'max_gws']) AS measure_name, unnest([t, w_speed, max_gws]) AS reading
    FROM ${timed_departures}
)
GROUP BY ALL
