-- Rows per input table and the double cells that held NaN.
SELECT 'flights' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE isnan(dep_delay)) + count(*) FILTER (WHERE isnan(arr_delay))
            + count(*) FILTER (WHERE isnan(air_time)) AS BIGINT) AS nan_to_null FROM flights
UNION ALL
SELECT 'weather', count(*), CAST(count(*) FILTER (WHERE isnan(temp)) + count(*) FILTER (WHERE isnan(dewp))
       + count(*) FILTER (WHERE isnan(humid)) + count(*) FILTER (WHERE isnan(wind_dir))
       + count(*) FILTER (WHERE isnan(wind_speed)) + count(*) FILTER (WHERE isnan(wind_gust))
       + count(*) FILTER (WHERE isnan(precip)) + count(*) FILTER (WHERE isnan(pressure))
       + count(*) FILTER (WHERE isnan(visib)) AS BIGINT) FROM weather
UNION ALL
SELECT 'airports', count(*), CAST(count(*) FILTER (WHERE isnan(lat)) + count(*) FILTER (WHERE isnan(lon)) AS BIGINT) FROM airports
UNION ALL
SELECT 'airlines', count(*), CAST(0 AS BIGINT) FROM airlines
