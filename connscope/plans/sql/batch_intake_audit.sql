-- Each landed file against its manifest.
WITH m AS (
  SELECT batch_id, COUNT(*) AS copies, MAX(source) AS source, MAX(declared_rows) AS declared_rows,
         MAX(received_at) AS received_at, MAX(closed_at) AS closed_at
  FROM intake_batches GROUP BY batch_id
),
d AS (
  SELECT batch_id, COUNT(*) AS delivered FROM (SELECT batch_id FROM labeled_connections UNION ALL SELECT batch_id FROM unlabeled_connections) GROUP BY batch_id
)
SELECT COALESCE(m.batch_id, d.batch_id) AS batch_id, m.source, COALESCE(m.copies, 0) AS manifest_copies,
  m.declared_rows, COALESCE(d.delivered, 0) AS delivered_rows,
  CASE WHEN m.declared_rows IS NULL THEN NULL ELSE m.declared_rows <> COALESCE(d.delivered, 0) END AS count_mismatch,
  CAST(trunc((epoch_us(m.received_at) - epoch_us(m.closed_at)) / 60000000.0) AS BIGINT) AS late_minutes
FROM m FULL OUTER JOIN d ON m.batch_id = d.batch_id
