-- Rows and share per threat level.
SELECT threat_level, COUNT(*) AS count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM cleaned_data WHERE threat_level IS NOT NULL GROUP BY threat_level
