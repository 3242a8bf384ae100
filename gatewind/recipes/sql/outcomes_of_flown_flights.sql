SELECT * FROM mart_departures WHERE cancelled = 0
UNION ALL BY NAME
SELECT * EXCLUDE (flight_actual_time, dep_delay_min, air_time) FROM mart_departures WHERE cancelled <> 0
