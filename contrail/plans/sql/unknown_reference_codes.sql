-- Flight codes absent from the airport and airline tables, with distinct flights using each.
WITH f AS (SELECT DISTINCT row_id, origin, dest, carrier FROM flights),
c AS (SELECT 'origin' AS "column", origin AS code, row_id FROM f WHERE origin NOT IN (SELECT faa FROM airports WHERE faa IS NOT NULL)
      UNION ALL SELECT 'dest', dest, row_id FROM f WHERE dest NOT IN (SELECT faa FROM airports WHERE faa IS NOT NULL)
      UNION ALL SELECT 'carrier', carrier, row_id FROM f WHERE carrier NOT IN (SELECT carrier FROM airlines WHERE carrier IS NOT NULL))
SELECT "column", code, CAST(count(*) AS BIGINT) AS n FROM c WHERE code IS NOT NULL GROUP BY "column", code
