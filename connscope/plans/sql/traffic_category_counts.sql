-- Rows and share per traffic band.
SELECT traffic_category, COUNT(*) AS count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM cleaned_data WHERE traffic_category IS NOT NULL GROUP BY traffic_category
