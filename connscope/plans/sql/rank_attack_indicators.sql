-- Numeric columns by the share of anomaly-normal pairs in which the anomaly's value is higher.
WITH known AS (
  SELECT class, CAST(COLUMNS(* EXCLUDE (rec_id, source_rank, protocol_type, service, flag, class)) AS DOUBLE)
  FROM parsed_records WHERE source_rank = 0 AND class IN ('anomaly', 'normal')
),
long AS (UNPIVOT known ON COLUMNS(* EXCLUDE (class)) INTO NAME name VALUE v),
counts AS (
  SELECT name, v, COUNT(CASE WHEN class = 'anomaly' THEN 1 END) AS a, COUNT(CASE WHEN class = 'normal' THEN 1 END) AS b
  FROM long GROUP BY name, v
),
won AS (SELECT name, a, b, a * (2 * SUM(b) OVER (PARTITION BY name ORDER BY v) - b) AS twice FROM counts),
sums AS (SELECT name, SUM(twice) AS twice, SUM(a) * SUM(b) AS pairs FROM won GROUP BY name)
SELECT name AS "column", CASE WHEN pairs > 0 THEN CAST(twice AS DOUBLE) / (2 * CAST(pairs AS DOUBLE)) END AS auc,
  CASE WHEN twice > pairs THEN 'higher' WHEN twice < pairs THEN 'lower' ELSE 'none' END AS direction,
  row_number() OVER (ORDER BY abs(twice - pairs) DESC, name) AS position,
  name IN ('root_shell', 'num_failed_logins', 'wrong_fragment', 'su_attempted', 'serror_rate', 'urgent') AS in_rules
FROM sums
