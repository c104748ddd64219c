-- Headline KPIs of every saved selection.
WITH m AS (
  SELECT s.selection_id, t.* FROM dashboard_selections s LEFT JOIN cleaned_data t ON (s.protocol_type IS NULL OR s.protocol_type = 'All' OR t.protocol_type = s.protocol_type) AND (s.service IS NULL OR s.service = 'All' OR t.service = s.service) AND (s.class IS NULL OR s.class = 'All' OR t.class = s.class) AND (s.threat_level IS NULL OR s.threat_level = 'All' OR t.threat_level = s.threat_level) AND (s.traffic_category IS NULL OR s.traffic_category = 'All' OR t.traffic_category = s.traffic_category) AND (s.flag IS NULL OR s.flag = 'All' OR t.flag = s.flag)
),
svc AS (
  SELECT selection_id, service, COUNT(*) AS attacks FROM m WHERE class = 'anomaly' AND service IS NOT NULL GROUP BY selection_id, service
),
top AS (
  SELECT selection_id, service FROM svc QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY attacks DESC, service ASC) = 1
)
SELECT m.selection_id,
  COUNT(m.record_index) AS total_records,
  COUNT(CASE WHEN m.class = 'anomaly' THEN 1 END) AS total_attacks,
  COALESCE(round_even(CAST(COUNT(CASE WHEN m.class = 'anomaly' THEN 1 END) AS DOUBLE) * 10000 / NULLIF(COUNT(m.record_index), 0), 0) / 100, 0.0) AS attack_pct,
  CAST(trunc(COALESCE(SUM(m.total_traffic), 0)) AS BIGINT) AS traffic_volume,
  COUNT(CASE WHEN m.threat_level = 'High' THEN 1 END) AS high_risk_events,
  COUNT(DISTINCT m.service) AS unique_services,
  COUNT(DISTINCT m.protocol_type) AS unique_protocols,
  COALESCE(MAX(top.service), 'Not available') AS top_attacked_service
FROM m LEFT JOIN top ON m.selection_id = top.selection_id
GROUP BY m.selection_id
