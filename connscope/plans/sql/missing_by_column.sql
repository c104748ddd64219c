-- Null counts per column, where above zero.
SELECT * FROM (
SELECT 'protocol_type' AS column, COUNT(CASE WHEN protocol_type IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'service' AS column, COUNT(CASE WHEN service IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'flag' AS column, COUNT(CASE WHEN flag IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'class' AS column, COUNT(CASE WHEN class IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'duration' AS column, COUNT(CASE WHEN duration IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'src_bytes' AS column, COUNT(CASE WHEN src_bytes IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_bytes' AS column, COUNT(CASE WHEN dst_bytes IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'land' AS column, COUNT(CASE WHEN land IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'wrong_fragment' AS column, COUNT(CASE WHEN wrong_fragment IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'urgent' AS column, COUNT(CASE WHEN urgent IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'hot' AS column, COUNT(CASE WHEN hot IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'num_failed_logins' AS column, COUNT(CASE WHEN num_failed_logins IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'logged_in' AS column, COUNT(CASE WHEN logged_in IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'num_compromised' AS column, COUNT(CASE WHEN num_compromised IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'root_shell' AS column, COUNT(CASE WHEN root_shell IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'su_attempted' AS column, COUNT(CASE WHEN su_attempted IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'num_root' AS column, COUNT(CASE WHEN num_root IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'num_file_creations' AS column, COUNT(CASE WHEN num_file_creations IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'num_shells' AS column, COUNT(CASE WHEN num_shells IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'num_access_files' AS column, COUNT(CASE WHEN num_access_files IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'num_outbound_cmds' AS column, COUNT(CASE WHEN num_outbound_cmds IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'is_host_login' AS column, COUNT(CASE WHEN is_host_login IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'is_guest_login' AS column, COUNT(CASE WHEN is_guest_login IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'count' AS column, COUNT(CASE WHEN count IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'srv_count' AS column, COUNT(CASE WHEN srv_count IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_count' AS column, COUNT(CASE WHEN dst_host_count IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_srv_count' AS column, COUNT(CASE WHEN dst_host_srv_count IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'serror_rate' AS column, COUNT(CASE WHEN serror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'srv_serror_rate' AS column, COUNT(CASE WHEN srv_serror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'rerror_rate' AS column, COUNT(CASE WHEN rerror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'srv_rerror_rate' AS column, COUNT(CASE WHEN srv_rerror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'same_srv_rate' AS column, COUNT(CASE WHEN same_srv_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'diff_srv_rate' AS column, COUNT(CASE WHEN diff_srv_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'srv_diff_host_rate' AS column, COUNT(CASE WHEN srv_diff_host_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_same_srv_rate' AS column, COUNT(CASE WHEN dst_host_same_srv_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_diff_srv_rate' AS column, COUNT(CASE WHEN dst_host_diff_srv_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_same_src_port_rate' AS column, COUNT(CASE WHEN dst_host_same_src_port_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_srv_diff_host_rate' AS column, COUNT(CASE WHEN dst_host_srv_diff_host_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_serror_rate' AS column, COUNT(CASE WHEN dst_host_serror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_srv_serror_rate' AS column, COUNT(CASE WHEN dst_host_srv_serror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_rerror_rate' AS column, COUNT(CASE WHEN dst_host_rerror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'dst_host_srv_rerror_rate' AS column, COUNT(CASE WHEN dst_host_srv_rerror_rate IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'total_traffic' AS column, COUNT(CASE WHEN total_traffic IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'traffic_category' AS column, COUNT(CASE WHEN traffic_category IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'threat_level' AS column, COUNT(CASE WHEN threat_level IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'connection_category' AS column, COUNT(CASE WHEN connection_category IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'risk_score' AS column, COUNT(CASE WHEN risk_score IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'attack_severity' AS column, COUNT(CASE WHEN attack_severity IS NULL THEN 1 END) AS missing FROM cleaned_data
UNION ALL
SELECT 'record_index' AS column, COUNT(CASE WHEN record_index IS NULL THEN 1 END) AS missing FROM cleaned_data
) m WHERE missing > 0
