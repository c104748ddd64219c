-- Anomaly share of the cleaned records per sensor and UTC day of capture.
WITH keys AS (
  SELECT rec_id, 0 AS source_rank, batch_id FROM labeled_connections
  UNION ALL SELECT rec_id, 1, batch_id FROM unlabeled_connections
),
files AS (
  SELECT DISTINCT batch_id, sensor, CAST(opened_at AT TIME ZONE 'UTC' AS DATE) AS capture_day FROM intake_batches
)
SELECT f.sensor, f.capture_day, COUNT(*) AS records,
  COUNT(CASE WHEN k.source_rank = 0 THEN 1 END) AS labeled_records,
  COUNT(CASE WHEN c.class = 'anomaly' THEN 1 END) AS attacks,
  COUNT(CASE WHEN c.class = 'anomaly' THEN 1 END) / COUNT(*) AS attack_share,
  COUNT(CASE WHEN c.class = 'anomaly' THEN 1 END) / NULLIF(COUNT(CASE WHEN k.source_rank = 0 THEN 1 END), 0) AS labeled_attack_share
FROM cleaned_data c JOIN keys k ON c.rec_id = k.rec_id
LEFT JOIN files f ON k.batch_id = f.batch_id
GROUP BY f.sensor, f.capture_day
