-- Rows matched by every saved selection.
SELECT s.selection_id, COUNT(t.record_index) AS matched_rows, COUNT(t.record_index) = 0 AS is_empty
FROM dashboard_selections s LEFT JOIN cleaned_data t ON (s.protocol_type IS NULL OR s.protocol_type = 'All' OR t.protocol_type = s.protocol_type) AND (s.service IS NULL OR s.service = 'All' OR t.service = s.service) AND (s.class IS NULL OR s.class = 'All' OR t.class = s.class) AND (s.threat_level IS NULL OR s.threat_level = 'All' OR t.threat_level = s.threat_level) AND (s.traffic_category IS NULL OR s.traffic_category = 'All' OR t.traffic_category = s.traffic_category) AND (s.flag IS NULL OR s.flag = 'All' OR t.flag = s.flag)
GROUP BY s.selection_id
