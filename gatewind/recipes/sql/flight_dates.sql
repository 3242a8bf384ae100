SELECT flight_date, if(year(parsed_date) > 0, parsed_date, NULL) AS parsed_date FROM ${judged_flights}
