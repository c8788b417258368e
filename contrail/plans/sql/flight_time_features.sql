-- Calendar and time-of-day features of every distinct flight.
WITH f AS (SELECT DISTINCT row_id, year, month, day, sched_dep_time, time_hour FROM flights),
g AS (SELECT row_id, make_date(year, month, day) AS flight_date,
             CAST(least(greatest(coalesce(trunc(sched_dep_time / 100), hour(time_hour), 0), 0), 23) AS INTEGER) AS dep_hour
      FROM f)
SELECT row_id, flight_date, CAST(isodow(flight_date) - 1 AS INTEGER) AS dow,
       CASE WHEN isodow(flight_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN flight_date IN (DATE '2013-01-01', DATE '2013-01-21', DATE '2013-02-18', DATE '2013-05-27',
                                 DATE '2013-07-04', DATE '2013-09-02', DATE '2013-10-14', DATE '2013-11-11',
                                 DATE '2013-11-28', DATE '2013-12-25') THEN 1 ELSE 0 END AS is_holiday,
       dep_hour, CASE WHEN dep_hour IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END AS is_peak,
       CASE WHEN dep_hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_redeye
FROM g
