-- Traffic-page KPIs of the whole table.
WITH p AS (SELECT protocol_type FROM cleaned_data WHERE protocol_type IS NOT NULL GROUP BY protocol_type ORDER BY SUM(total_traffic) DESC, protocol_type LIMIT 1),
s AS (SELECT service FROM cleaned_data WHERE service IS NOT NULL GROUP BY service ORDER BY SUM(total_traffic) DESC, service LIMIT 1)
SELECT COUNT(*) AS total_records,
  CAST(trunc(COALESCE(SUM(total_traffic), 0)) AS BIGINT) AS traffic_volume,
  round_even(SUM(duration) * 100 / NULLIF(COUNT(*), 0), 0) / 100 AS avg_duration,
  CAST(round_even(SUM(src_bytes) / NULLIF(COUNT(*), 0), 0) AS BIGINT) AS avg_src_bytes,
  CAST(round_even(SUM(dst_bytes) / NULLIF(COUNT(*), 0), 0) AS BIGINT) AS avg_dst_bytes,
  upper((SELECT protocol_type FROM p)) AS top_traffic_protocol,
  (SELECT service FROM s) AS top_traffic_service
FROM cleaned_data
