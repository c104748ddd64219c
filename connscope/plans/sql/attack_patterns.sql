-- Combinations of values with a higher attack share than every simpler combination.
WITH labeled AS (
  SELECT protocol_type AS p, service AS s, flag AS f, traffic_category AS t, connection_category AS d,
    CASE WHEN class = 'anomaly' THEN 1 ELSE 0 END AS attack
  FROM cleaned_data WHERE source_rank = 0
),
cubed AS (
  SELECT p, s, f, t, d, COUNT(*) AS n, SUM(attack) AS a FROM labeled GROUP BY CUBE (p, s, f, t, d)
  HAVING (GROUPING(p) = 1 OR p IS NOT NULL) AND (GROUPING(s) = 1 OR s IS NOT NULL) AND (GROUPING(f) = 1 OR f IS NOT NULL)
    AND (GROUPING(t) = 1 OR t IS NOT NULL) AND (GROUPING(d) = 1 OR d IS NOT NULL)
),
frequent AS (SELECT * FROM cubed WHERE 1000 * n >= (SELECT COUNT(*) FROM labeled))
SELECT x.p AS protocol_type, x.s AS service, x.f AS flag, x.t AS traffic_category, x.d AS connection_category,
  x.n AS records, CAST(x.a AS BIGINT) AS attacks, CAST(x.a AS DOUBLE) / x.n AS attack_share,
  (CAST(x.a AS DOUBLE) / x.n) / (SELECT AVG(attack) FROM labeled) AS lift
FROM frequent x
WHERE COALESCE(x.p, x.s, x.f, x.t, x.d) IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM frequent y
  WHERE (y.p IS NULL OR y.p = x.p) AND (y.s IS NULL OR y.s = x.s) AND (y.f IS NULL OR y.f = x.f)
    AND (y.t IS NULL OR y.t = x.t) AND (y.d IS NULL OR y.d = x.d)
    AND (y.p, y.s, y.f, y.t, y.d) IS DISTINCT FROM (x.p, x.s, x.f, x.t, x.d)
    AND x.a * y.n <= y.a * x.n
)
