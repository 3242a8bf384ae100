SELECT * FROM mart_departures WHERE cancelled <> 0
