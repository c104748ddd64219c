-- Traffic and share per protocol.
SELECT protocol_type, SUM(total_traffic) AS total_traffic, CASE WHEN SUM(SUM(total_traffic)) OVER () <> 0 THEN 100.0 * SUM(total_traffic) / SUM(SUM(total_traffic)) OVER () END AS pct FROM cleaned_data WHERE protocol_type IS NOT NULL GROUP BY protocol_type
