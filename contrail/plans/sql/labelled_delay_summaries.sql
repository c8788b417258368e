-- Delay count and mean per weekday, month and peak band, with display labels.
WITH labels(dimension, code, label) AS (VALUES
  ('dow', 0, 'Monday'), ('dow', 1, 'Tuesday'), ('dow', 2, 'Wednesday'), ('dow', 3, 'Thursday'),
  ('dow', 4, 'Friday'), ('dow', 5, 'Saturday'), ('dow', 6, 'Sunday'),
  ('month', 1, 'January'), ('month', 2, 'February'), ('month', 3, 'March'), ('month', 4, 'April'),
  ('month', 5, 'May'), ('month', 6, 'June'), ('month', 7, 'July'), ('month', 8, 'August'),
  ('month', 9, 'September'), ('month', 10, 'October'), ('month', 11, 'November'), ('month', 12, 'December'),
  ('is_peak', 0, 'Off-peak'), ('is_peak', 1, 'Peak')),
g AS (
  SELECT 'dow' AS dimension, dow AS code, count(*) AS n, avg(arr_delay) AS mean_delay FROM model_table GROUP BY dow
  UNION ALL SELECT 'month', month, count(*), avg(arr_delay) FROM model_table GROUP BY month
  UNION ALL SELECT 'is_peak', is_peak, count(*), avg(arr_delay) FROM model_table GROUP BY is_peak)
SELECT g.dimension, CAST(g.code AS INTEGER) AS code, l.label, CAST(g.n AS BIGINT) AS n, g.mean_delay
FROM g LEFT JOIN labels l ON l.dimension = g.dimension AND l.code = g.code
