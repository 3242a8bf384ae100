WITH records AS (SELECT * FROM ${keyed_records}),
loads AS (
    SELECT feed, loaded_ts, count(*) AS raw_rows, count(*) FILTER (faulty) AS malformed_rows
    FROM (
        SELECT 'flights' AS feed, loaded_ts, len(faults) > 0 AS faulty FROM ${judged_flights}
        UNION ALL
        SELECT 'weather', loaded_ts, len(faults) > 0 FROM ${judged_weather}
    )
    GROUP BY ALL
),
conflicts AS (
    SELECT feed, loaded_ts, count(*) AS found
    FROM (SELECT feed, loaded_ts, row_key FROM records GROUP BY ALL HAVING count(DISTINCT content) > 1)
    GROUP BY ALL
),
verdicts AS (
    SELECT loads.*,
           coalesce(found, 0) AS conflicting_keys,
           if(malformed_rows > 0 OR (feed = 'flights' AND conflicting_keys > 0), 'refused', 'accepted') AS verdict
    FROM loads LEFT JOIN conflicts USING (feed, loaded_ts)
),
firsts AS (
    SELECT feed, row_key, min(loaded_ts) AS loaded_ts
    FROM records JOIN verdicts USING (feed, loaded_ts)
    WHERE verdict = 'accepted'
    GROUP BY feed, row_key
)
SELECT verdicts.*, count(row_key) AS new_keys
FROM verdicts LEFT JOIN firsts USING (feed, loaded_ts)
GROUP BY ALL
