SELECT feed,
       loaded_ts,
       strftime(event_date, '%Y-%m') AS year_month,
       count(*) AS raw_rows,
       count(DISTINCT row_key) FILTER (loaded_ts = first_load) AS new_keys,
       count(DISTINCT row_key) FILTER (loaded_ts > first_load) AS resent_keys,
       min(loaded_ts::DATE - event_date)::INT AS min_lag_days,
       max(loaded_ts::DATE - event_date)::INT AS max_lag_days
FROM (SELECT *, min(loaded_ts) OVER (PARTITION BY feed, row_key) AS first_load FROM ${keyed_records})
GROUP BY ALL
