-- Attack share per service and capture day against the service's previous seven days.
WITH files AS (
  SELECT batch_id, MAX(CAST(opened_at AT TIME ZONE 'UTC' AS DATE)) AS capture_day FROM intake_batches GROUP BY batch_id
),
lines AS (SELECT rec_id, MIN(batch_id) AS batch_id FROM labeled_connections GROUP BY rec_id),
days AS (
  SELECT c.service, f.capture_day, COUNT(*) AS n, COUNT(CASE WHEN c.class = 'anomaly' THEN 1 END) AS a
  FROM cleaned_data c JOIN lines l ON c.rec_id = l.rec_id JOIN files f ON l.batch_id = f.batch_id
  WHERE c.source_rank = 0 GROUP BY c.service, f.capture_day
),
compared AS (
  SELECT d.service, d.capture_day, d.n, d.a, COALESCE(SUM(p.n), 0) AS pn, COALESCE(SUM(p.a), 0) AS pa
  FROM days d LEFT JOIN days p ON p.service IS NOT DISTINCT FROM d.service
    AND date_diff('day', p.capture_day, d.capture_day) BETWEEN 1 AND 7
  GROUP BY d.service, d.capture_day, d.n, d.a
),
scored AS (
  SELECT *, CASE WHEN pn = 0 THEN NULL WHEN a + pa = 0 OR a + pa = n + pn THEN 0.0
    ELSE (CAST(a AS DOUBLE) / n - CAST(pa AS DOUBLE) / pn)
      / sqrt(CAST(a + pa AS DOUBLE) / (n + pn) * (1 - CAST(a + pa AS DOUBLE) / (n + pn)) * (1.0 / n + 1.0 / pn)) END AS score
  FROM compared
)
SELECT service, capture_day, n AS records, a AS attacks, CAST(pn AS BIGINT) AS prior_records, CAST(pa AS BIGINT) AS prior_attacks,
  score AS surge_score, COALESCE(score > 3, FALSE) AS surge
FROM scored
