-- Mean delay per airline with its stored name, ranked from most delayed.
WITH g AS (SELECT carrier, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay FROM model_table GROUP BY carrier)
SELECT g.carrier, a.name AS airline_name, g.n, g.mean_delay,
       CAST(rank() OVER (ORDER BY g.mean_delay DESC) AS INTEGER) AS delay_rank
FROM g LEFT JOIN airlines a ON a.carrier = g.carrier
