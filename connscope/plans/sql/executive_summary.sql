-- Headline KPIs of the whole table.
WITH svc AS (
  SELECT service, COUNT(*) AS attacks FROM cleaned_data WHERE class = 'anomaly' AND service IS NOT NULL GROUP BY service
),
top AS (SELECT service FROM svc ORDER BY attacks DESC, service ASC LIMIT 1)
SELECT COUNT(*) AS total_records,
  COUNT(CASE WHEN class = 'anomaly' THEN 1 END) AS total_attacks,
  COALESCE(round_even(CAST(COUNT(CASE WHEN class = 'anomaly' THEN 1 END) AS DOUBLE) * 10000 / NULLIF(COUNT(*), 0), 0) / 100, 0.0) AS attack_pct,
  CAST(trunc(COALESCE(SUM(total_traffic), 0)) AS BIGINT) AS traffic_volume,
  COUNT(CASE WHEN threat_level = 'High' THEN 1 END) AS high_risk_events,
  COUNT(DISTINCT service) AS unique_services,
  COUNT(DISTINCT protocol_type) AS unique_protocols,
  COALESCE((SELECT service FROM top), 'Not available') AS top_attacked_service
FROM cleaned_data
