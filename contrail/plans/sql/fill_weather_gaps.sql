-- Hourly weather without gaps: short ones lie on a straight line between the nearest stored values.
WITH w AS (
  SELECT DISTINCT origin, time_hour, true AS observed,
         CASE WHEN NOT isnan(temp) THEN temp END AS temp,
         CASE WHEN NOT isnan(dewp) THEN dewp END AS dewp,
         CASE WHEN NOT isnan(humid) THEN humid END AS humid,
         CASE WHEN NOT isnan(wind_speed) THEN wind_speed END AS wind_speed,
         CASE WHEN NOT isnan(precip) THEN precip END AS precip,
         CASE WHEN NOT isnan(pressure) THEN pressure END AS pressure,
         CASE WHEN NOT isnan(visib) THEN visib END AS visib,
         CASE WHEN NOT isnan(wind_dir) THEN wind_dir END AS wind_dir,
         CASE WHEN NOT isnan(wind_gust) THEN wind_gust END AS wind_gust
  FROM weather
),
hours AS (
  SELECT origin, unnest(generate_series(min(time_hour), max(time_hour), INTERVAL 1 HOUR)) AS time_hour FROM w GROUP BY origin
),
o AS (SELECT hours.origin, hours.time_hour, w.* EXCLUDE (origin, time_hour) FROM hours LEFT JOIN w USING (origin, time_hour)),
g AS (
  SELECT *,
         last_value(CASE WHEN temp IS NOT NULL THEN time_hour END IGNORE NULLS) OVER past AS a_temp, last_value(temp IGNORE NULLS) OVER past AS va_temp,
         first_value(CASE WHEN temp IS NOT NULL THEN time_hour END IGNORE NULLS) OVER ahead AS b_temp, first_value(temp IGNORE NULLS) OVER ahead AS vb_temp,
         last_value(CASE WHEN dewp IS NOT NULL THEN time_hour END IGNORE NULLS) OVER past AS a_dewp, last_value(dewp IGNORE NULLS) OVER past AS va_dewp,
         first_value(CASE WHEN dewp IS NOT NULL THEN time_hour END IGNORE NULLS) OVER ahead AS b_dewp, first_value(dewp IGNORE NULLS) OVER ahead AS vb_dewp,
         last_value(CASE WHEN humid IS NOT NULL THEN time_hour END IGNORE NULLS) OVER past AS a_humid, last_value(humid IGNORE NULLS) OVER past AS va_humid,
         first_value(CASE WHEN humid IS NOT NULL THEN time_hour END IGNORE NULLS) OVER ahead AS b_humid, first_value(humid IGNORE NULLS) OVER ahead AS vb_humid,
         last_value(CASE WHEN wind_speed IS NOT NULL THEN time_hour END IGNORE NULLS) OVER past AS a_wind_speed, last_value(wind_speed IGNORE NULLS) OVER past AS va_wind_speed,
         first_value(CASE WHEN wind_speed IS NOT NULL THEN time_hour END IGNORE NULLS) OVER ahead AS b_wind_speed, first_value(wind_speed IGNORE NULLS) OVER ahead AS vb_wind_speed,
         last_value(CASE WHEN precip IS NOT NULL THEN time_hour END IGNORE NULLS) OVER past AS a_precip, last_value(precip IGNORE NULLS) OVER past AS va_precip,
         first_value(CASE WHEN precip IS NOT NULL THEN time_hour END IGNORE NULLS) OVER ahead AS b_precip, first_value(precip IGNORE NULLS) OVER ahead AS vb_precip,
         last_value(CASE WHEN pressure IS NOT NULL THEN time_hour END IGNORE NULLS) OVER past AS a_pressure, last_value(pressure IGNORE NULLS) OVER past AS va_pressure,
         first_value(CASE WHEN pressure IS NOT NULL THEN time_hour END IGNORE NULLS) OVER ahead AS b_pressure, first_value(pressure IGNORE NULLS) OVER ahead AS vb_pressure,
         last_value(CASE WHEN visib IS NOT NULL THEN time_hour END IGNORE NULLS) OVER past AS a_visib, last_value(visib IGNORE NULLS) OVER past AS va_visib,
         first_value(CASE WHEN visib IS NOT NULL THEN time_hour END IGNORE NULLS) OVER ahead AS b_visib, first_value(visib IGNORE NULLS) OVER ahead AS vb_visib
  FROM o
  WINDOW past AS (PARTITION BY origin ORDER BY time_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY origin ORDER BY time_hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
f AS (
  SELECT origin, time_hour,
         coalesce(g.temp, CASE WHEN date_diff('hour', a_temp, b_temp) <= 6
           THEN va_temp + (vb_temp - va_temp) * date_diff('hour', a_temp, g.time_hour) / date_diff('hour', a_temp, b_temp) END) AS temp,
         coalesce(g.dewp, CASE WHEN date_diff('hour', a_dewp, b_dewp) <= 6
           THEN va_dewp + (vb_dewp - va_dewp) * date_diff('hour', a_dewp, g.time_hour) / date_diff('hour', a_dewp, b_dewp) END) AS dewp,
         coalesce(g.humid, CASE WHEN date_diff('hour', a_humid, b_humid) <= 6
           THEN va_humid + (vb_humid - va_humid) * date_diff('hour', a_humid, g.time_hour) / date_diff('hour', a_humid, b_humid) END) AS humid,
         coalesce(g.wind_speed, CASE WHEN date_diff('hour', a_wind_speed, b_wind_speed) <= 6
           THEN va_wind_speed + (vb_wind_speed - va_wind_speed) * date_diff('hour', a_wind_speed, g.time_hour) / date_diff('hour', a_wind_speed, b_wind_speed) END) AS wind_speed,
         coalesce(g.precip, CASE WHEN date_diff('hour', a_precip, b_precip) <= 6
           THEN va_precip + (vb_precip - va_precip) * date_diff('hour', a_precip, g.time_hour) / date_diff('hour', a_precip, b_precip) END) AS precip,
         coalesce(g.pressure, CASE WHEN date_diff('hour', a_pressure, b_pressure) <= 6
           THEN va_pressure + (vb_pressure - va_pressure) * date_diff('hour', a_pressure, g.time_hour) / date_diff('hour', a_pressure, b_pressure) END) AS pressure,
         coalesce(g.visib, CASE WHEN date_diff('hour', a_visib, b_visib) <= 6
           THEN va_visib + (vb_visib - va_visib) * date_diff('hour', a_visib, g.time_hour) / date_diff('hour', a_visib, b_visib) END) AS visib
  FROM g
)
SELECT f.origin, f.time_hour, coalesce(o.observed, false) AS observed, f.temp, f.dewp, f.humid, o.wind_dir, f.wind_speed, o.wind_gust,
       f.precip, f.pressure, f.visib,
       CAST(CAST(o.temp IS NULL AND f.temp IS NOT NULL AS INTEGER) + CAST(o.dewp IS NULL AND f.dewp IS NOT NULL AS INTEGER) + CAST(o.humid IS NULL AND f.humid IS NOT NULL AS INTEGER) + CAST(o.wind_speed IS NULL AND f.wind_speed IS NOT NULL AS INTEGER) + CAST(o.precip IS NULL AND f.precip IS NOT NULL AS INTEGER) + CAST(o.pressure IS NULL AND f.pressure IS NOT NULL AS INTEGER) + CAST(o.visib IS NULL AND f.visib IS NOT NULL AS INTEGER) AS INTEGER) AS n_filled
FROM f JOIN o USING (origin, time_hour)
