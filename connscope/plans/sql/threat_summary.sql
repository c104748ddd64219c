-- Threat-page KPIs of the whole table.
WITH svc AS (SELECT service FROM cleaned_data WHERE class = 'anomaly' AND service IS NOT NULL GROUP BY service ORDER BY COUNT(*) DESC, service LIMIT 1),
flg AS (SELECT flag FROM cleaned_data WHERE class = 'anomaly' AND flag IS NOT NULL GROUP BY flag ORDER BY COUNT(*) DESC, flag LIMIT 1),
sev AS (SELECT attack_severity FROM cleaned_data WHERE attack_severity IS NOT NULL GROUP BY attack_severity ORDER BY COUNT(*) DESC, attack_severity LIMIT 1)
SELECT COUNT(CASE WHEN class = 'anomaly' THEN 1 END) AS total_attacks,
  COALESCE(round_even(CAST(COUNT(CASE WHEN class = 'anomaly' THEN 1 END) AS DOUBLE) * 10000 / NULLIF(COUNT(*), 0), 0) / 100, 0.0) AS attack_pct,
  COUNT(CASE WHEN threat_level = 'High' THEN 1 END) AS high_risk_events,
  COALESCE((SELECT service FROM svc), 'Not available') AS top_attacked_service,
  COALESCE((SELECT flag FROM flg), 'N/A') AS top_attack_flag,
  (SELECT attack_severity FROM sev) AS top_severity,
  round_even(CAST(SUM(risk_score) AS DOUBLE) * 10 / NULLIF(COUNT(*), 0), 0) / 10 AS avg_risk_score
FROM cleaned_data
