-- The six-line cleaning summary.
SELECT * FROM (VALUES
  ('Records Before', CAST(((SELECT COUNT(*) FROM labeled_connections) + (SELECT COUNT(*) FROM unlabeled_connections)) AS VARCHAR)),
  ('Duplicates Removed', CAST(((SELECT COUNT(*) FROM labeled_connections) + (SELECT COUNT(*) FROM unlabeled_connections)) - (SELECT COUNT(*) FROM cleaned_data) AS VARCHAR)),
  ('Records After', CAST((SELECT COUNT(*) FROM cleaned_data) AS VARCHAR)),
  ('Missing Values', CAST((SELECT missing_cells FROM missing_counts) AS VARCHAR)),
  ('Outliers Capped (IQR×3)', 'Yes — capped, not removed'),
  ('Features Engineered', '7 (total_traffic, traffic_category, threat_level, connection_category, risk_score, attack_severity, record_index)')
) v(step, value)
