-- Anomalies per flag and protocol.
SELECT flag, protocol_type, COUNT(*) AS count FROM cleaned_data WHERE flag IS NOT NULL AND protocol_type IS NOT NULL AND class = 'anomaly' GROUP BY flag, protocol_type
