-- The study's model table: distinct flights with a known delay, calendar and
-- clock features, the weather at the departure hour, group-then-column median
-- imputation, weather flags, and the open delay range (-120, 600) applied last.
WITH
flights_clean AS (
  SELECT * REPLACE (CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay)
  FROM flights
),
kept AS (
  SELECT DISTINCT ON (row_id) *
  FROM flights_clean
  WHERE arr_delay IS NOT NULL
),
featured AS (
  SELECT row_id, year, month, day, origin, dest, carrier, flight, distance, time_hour, arr_delay,
         CAST(least(greatest(coalesce(trunc(sched_dep_time / 100), hour(time_hour), 0), 0), 23) AS INTEGER) AS dep_hour,
         CAST(isodow(make_date(year, month, day)) - 1 AS INTEGER) AS dow,
         make_date(year, month, day) AS flight_date
  FROM kept
),
weather_distinct AS (
  SELECT DISTINCT origin, time_hour, temp, dewp, humid, wind_dir, wind_speed, wind_gust, precip, pressure, visib
  FROM weather
),
joined AS (
  SELECT f.*, w.temp, w.dewp, w.humid, w.wind_dir, w.wind_speed, w.wind_gust, w.precip, w.pressure, w.visib
  FROM featured f LEFT JOIN weather_distinct w ON f.origin = w.origin AND f.time_hour = w.time_hour
),
group_medians AS (
  SELECT origin, month, dep_hour,
         median(temp) AS m_temp, median(dewp) AS m_dewp, median(humid) AS m_humid,
         median(wind_dir) AS m_wind_dir, median(wind_speed) AS m_wind_speed, median(wind_gust) AS m_wind_gust,
         median(precip) AS m_precip, median(pressure) AS m_pressure, median(visib) AS m_visib
  FROM joined GROUP BY origin, month, dep_hour
),
group_filled AS (
  SELECT j.* REPLACE (
           coalesce(j.temp, g.m_temp) AS temp, coalesce(j.dewp, g.m_dewp) AS dewp,
           coalesce(j.humid, g.m_humid) AS humid, coalesce(j.wind_dir, g.m_wind_dir) AS wind_dir,
           coalesce(j.wind_speed, g.m_wind_speed) AS wind_speed,
           coalesce(j.wind_gust, g.m_wind_gust) AS wind_gust, coalesce(j.precip, g.m_precip) AS precip,
           coalesce(j.pressure, g.m_pressure) AS pressure, coalesce(j.visib, g.m_visib) AS visib)
  FROM joined j JOIN group_medians g USING (origin, month, dep_hour)
),
column_medians AS (
  SELECT median(temp) AS c_temp, median(dewp) AS c_dewp, median(humid) AS c_humid,
         median(wind_speed) AS c_wind_speed, median(wind_gust) AS c_wind_gust, median(precip) AS c_precip,
         median(pressure) AS c_pressure, median(visib) AS c_visib
  FROM group_filled
),
filled AS (
  SELECT g.row_id, g.year, g.month, g.day, g.origin, g.dest, g.carrier, g.flight, g.distance, g.time_hour,
         g.arr_delay, g.dep_hour, g.dow, g.flight_date,
         coalesce(g.temp, c.c_temp) AS temp, coalesce(g.dewp, c.c_dewp) AS dewp,
         coalesce(g.humid, c.c_humid) AS humid, coalesce(g.wind_speed, c.c_wind_speed) AS wind_speed,
         coalesce(g.wind_gust, c.c_wind_gust) AS wind_gust, coalesce(g.precip, c.c_precip) AS precip,
         coalesce(g.pressure, c.c_pressure) AS pressure, coalesce(g.visib, c.c_visib) AS visib
  FROM group_filled g CROSS JOIN column_medians c
)
SELECT row_id, year, month, day, origin, dest, carrier, flight, distance, time_hour, arr_delay, dep_hour,
       CASE WHEN dep_hour IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END AS is_peak,
       CASE WHEN dep_hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_redeye,
       CASE WHEN dow >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN flight_date IN (DATE '2013-01-01', DATE '2013-01-21', DATE '2013-02-18', DATE '2013-05-27',
                                 DATE '2013-07-04', DATE '2013-09-02', DATE '2013-10-14', DATE '2013-11-11',
                                 DATE '2013-11-28', DATE '2013-12-25') THEN 1 ELSE 0 END AS is_holiday,
       dow, temp, dewp, humid, wind_speed, wind_gust, precip, pressure, visib,
       CASE WHEN precip > 0 THEN 1 ELSE 0 END AS is_precip,
       CASE WHEN visib < 3 THEN 1 ELSE 0 END AS low_vis,
       CASE WHEN wind_speed >= 15 THEN 1 ELSE 0 END AS high_wind
FROM filled
WHERE arr_delay > -120 AND arr_delay < 600
