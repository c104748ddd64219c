-- Records by their labels under both cap policies.
WITH pairs AS (
  SELECT 'threat_level' AS dimension, a.threat_level AS label_all, s.threat_level AS label_spared, a.class
  FROM cleaned_data a JOIN cleaned_data_skip_zero_iqr s ON a.record_index = s.record_index
  UNION ALL
  SELECT 'attack_severity' AS dimension, a.attack_severity AS label_all, s.attack_severity AS label_spared, a.class
  FROM cleaned_data a JOIN cleaned_data_skip_zero_iqr s ON a.record_index = s.record_index
  UNION ALL
  SELECT 'connection_category' AS dimension, a.connection_category AS label_all, s.connection_category AS label_spared, a.class
  FROM cleaned_data a JOIN cleaned_data_skip_zero_iqr s ON a.record_index = s.record_index
  UNION ALL
  SELECT 'traffic_category' AS dimension, a.traffic_category AS label_all, s.traffic_category AS label_spared, a.class
  FROM cleaned_data a JOIN cleaned_data_skip_zero_iqr s ON a.record_index = s.record_index
)
SELECT dimension, label_all, label_spared, COUNT(*) AS records, COUNT(CASE WHEN class = 'anomaly' THEN 1 END) AS attacks
FROM pairs
GROUP BY dimension, label_all, label_spared
