-- Rows per protocol and threat level.
SELECT protocol_type, threat_level, COUNT(*) AS count FROM cleaned_data WHERE protocol_type IS NOT NULL AND threat_level IS NOT NULL GROUP BY protocol_type, threat_level
