SELECT airport_dk,
       count(weather_archive.date_end) AS rows_before,
       count(offered.date_end) AS offered_rows,
       rows_before + offered_rows - count(*) AS clashing_rows,
       CASE WHEN offered_rows = 0 THEN 'idle' WHEN clashing_rows > 0 THEN 'refused' ELSE 'appended' END AS status,
       rows_before + if(status = 'appended', offered_rows, 0) AS rows_after
FROM weather_archive
FULL JOIN ${weather_history} offered USING (airport_dk, date_start)
GROUP BY airport_dk
