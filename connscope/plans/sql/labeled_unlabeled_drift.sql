-- Category shares per source and their gap.
WITH long AS (
  SELECT 'protocol_type' AS dimension, protocol_type AS value, source_rank FROM cleaned_data
  UNION ALL SELECT 'service', service, source_rank FROM cleaned_data
  UNION ALL SELECT 'flag', flag, source_rank FROM cleaned_data
),
g AS (
  SELECT dimension, value, COUNT(CASE WHEN source_rank = 0 THEN 1 END) AS l, COUNT(CASE WHEN source_rank = 1 THEN 1 END) AS u
  FROM long GROUP BY dimension, value
)
SELECT dimension, value,
  COALESCE(CAST(l AS DOUBLE) / NULLIF(SUM(l) OVER (PARTITION BY dimension), 0), 0.0) AS labeled_share,
  COALESCE(CAST(u AS DOUBLE) / NULLIF(SUM(u) OVER (PARTITION BY dimension), 0), 0.0) AS unlabeled_share,
  COALESCE(CAST(l AS DOUBLE) / NULLIF(SUM(l) OVER (PARTITION BY dimension), 0), 0.0)
    - COALESCE(CAST(u AS DOUBLE) / NULLIF(SUM(u) OVER (PARTITION BY dimension), 0), 0.0) AS share_gap
FROM g
