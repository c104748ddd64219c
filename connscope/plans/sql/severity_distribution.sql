-- Rows and share per severity.
SELECT attack_severity, COUNT(*) AS count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM cleaned_data WHERE attack_severity IS NOT NULL GROUP BY attack_severity
