-- The exported columns of the model table (month once; no row_id or flight).
SELECT year, month, day, origin, dest, carrier, distance, time_hour, arr_delay, dep_hour, is_peak, is_redeye,
       is_weekend, is_holiday, dow, temp, dewp, humid, wind_speed, wind_gust, precip, pressure, visib,
       is_precip, low_vis, high_wind
FROM model_table
