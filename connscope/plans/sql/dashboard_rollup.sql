-- Records and sums of their measures per combination of filter values.
SELECT protocol_type, service, flag, class, threat_level, traffic_category, connection_category, attack_severity, COUNT(*) AS records,
  CAST(SUM(total_traffic) AS DOUBLE) AS traffic_volume, CAST(SUM(duration) AS DOUBLE) AS total_duration, CAST(SUM(src_bytes) AS DOUBLE) AS total_src_bytes, CAST(SUM(dst_bytes) AS DOUBLE) AS total_dst_bytes, CAST(SUM(risk_score) AS BIGINT) AS total_risk_score
FROM cleaned_data
GROUP BY protocol_type, service, flag, class, threat_level, traffic_category, connection_category, attack_severity
