-- The twenty busiest destinations with trimmed airport names and mean delay.
WITH g AS (SELECT dest, CAST(count(*) AS BIGINT) AS n, avg(arr_delay) AS mean_delay FROM model_table GROUP BY dest),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, dest ASC) AS traffic_rank FROM g)
SELECT r.dest, trim(a.name) AS airport_name, r.n, r.mean_delay, CAST(r.traffic_rank AS INTEGER) AS traffic_rank
FROM r LEFT JOIN airports a ON a.faa = r.dest WHERE r.traffic_rank <= 20
