SELECT *, true AS rebuilt
FROM ${fact_departure_full}
WHERE strftime(flight_scheduled_ts, '%Y-%m') = '2024-02'
UNION ALL
SELECT * EXCLUDE (load_action), false
FROM ${fact_departure_incremental}
WHERE strftime(flight_scheduled_ts, '%Y-%m') <> '2024-02'
