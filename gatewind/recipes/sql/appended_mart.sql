SELECT * FROM mart_departures
