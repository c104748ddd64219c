-- Anomaly share of the cleaned records per landed file, with the file's capture window.
WITH keys AS (
  SELECT rec_id, batch_id FROM labeled_connections UNION ALL SELECT rec_id, batch_id FROM unlabeled_connections
),
per_batch AS (
  SELECT k.batch_id, COUNT(*) AS records, COUNT(CASE WHEN c.class = 'anomaly' THEN 1 END) AS attacks
  FROM cleaned_data c JOIN keys k ON c.rec_id = k.rec_id
  GROUP BY k.batch_id
),
files AS (
  SELECT batch_id, MAX(source) AS source, MAX(sensor) AS sensor, MAX(opened_at) AS opened_at, MAX(closed_at) AS closed_at
  FROM intake_batches GROUP BY batch_id
)
SELECT p.batch_id, f.source, f.sensor, epoch_us(f.opened_at) AS opened_at_us, epoch_us(f.closed_at) AS closed_at_us, p.records, p.attacks,
  round_even(CAST(p.attacks AS DOUBLE) * 10000 / p.records, 0) / 100 AS attack_pct
FROM per_batch p LEFT JOIN files f ON p.batch_id = f.batch_id
