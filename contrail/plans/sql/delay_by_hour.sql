-- Count and mean arrival delay for each scheduled departure hour 0..23.
SELECT CAST(h.dep_hour AS INTEGER) AS dep_hour, CAST(count(m.arr_delay) AS BIGINT) AS n, avg(m.arr_delay) AS mean_delay
FROM range(24) AS h(dep_hour) LEFT JOIN model_table m ON m.dep_hour = h.dep_hour
GROUP BY h.dep_hour
