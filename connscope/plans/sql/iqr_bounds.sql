-- Quartiles and three-IQR fences per numeric column.
SELECT "column", q1, q3, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (
SELECT 'duration' AS column, quantile_cont(CAST(duration AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(duration AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'src_bytes' AS column, quantile_cont(CAST(src_bytes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(src_bytes AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_bytes' AS column, quantile_cont(CAST(dst_bytes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_bytes AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'land' AS column, quantile_cont(CAST(land AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(land AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'wrong_fragment' AS column, quantile_cont(CAST(wrong_fragment AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(wrong_fragment AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'urgent' AS column, quantile_cont(CAST(urgent AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(urgent AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'hot' AS column, quantile_cont(CAST(hot AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(hot AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'num_failed_logins' AS column, quantile_cont(CAST(num_failed_logins AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_failed_logins AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'logged_in' AS column, quantile_cont(CAST(logged_in AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(logged_in AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'num_compromised' AS column, quantile_cont(CAST(num_compromised AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_compromised AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'root_shell' AS column, quantile_cont(CAST(root_shell AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(root_shell AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'su_attempted' AS column, quantile_cont(CAST(su_attempted AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(su_attempted AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'num_root' AS column, quantile_cont(CAST(num_root AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_root AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'num_file_creations' AS column, quantile_cont(CAST(num_file_creations AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_file_creations AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'num_shells' AS column, quantile_cont(CAST(num_shells AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_shells AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'num_access_files' AS column, quantile_cont(CAST(num_access_files AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_access_files AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'num_outbound_cmds' AS column, quantile_cont(CAST(num_outbound_cmds AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_outbound_cmds AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'is_host_login' AS column, quantile_cont(CAST(is_host_login AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(is_host_login AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'is_guest_login' AS column, quantile_cont(CAST(is_guest_login AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(is_guest_login AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'count' AS column, quantile_cont(CAST(count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(count AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'srv_count' AS column, quantile_cont(CAST(srv_count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_count AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_count' AS column, quantile_cont(CAST(dst_host_count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_count AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_srv_count' AS column, quantile_cont(CAST(dst_host_srv_count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_count AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'serror_rate' AS column, quantile_cont(CAST(serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'srv_serror_rate' AS column, quantile_cont(CAST(srv_serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'rerror_rate' AS column, quantile_cont(CAST(rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'srv_rerror_rate' AS column, quantile_cont(CAST(srv_rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'same_srv_rate' AS column, quantile_cont(CAST(same_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(same_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'diff_srv_rate' AS column, quantile_cont(CAST(diff_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(diff_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'srv_diff_host_rate' AS column, quantile_cont(CAST(srv_diff_host_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_diff_host_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_same_srv_rate' AS column, quantile_cont(CAST(dst_host_same_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_same_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_diff_srv_rate' AS column, quantile_cont(CAST(dst_host_diff_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_diff_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_same_src_port_rate' AS column, quantile_cont(CAST(dst_host_same_src_port_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_same_src_port_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_srv_diff_host_rate' AS column, quantile_cont(CAST(dst_host_srv_diff_host_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_diff_host_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_serror_rate' AS column, quantile_cont(CAST(dst_host_serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_srv_serror_rate' AS column, quantile_cont(CAST(dst_host_srv_serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_rerror_rate' AS column, quantile_cont(CAST(dst_host_rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
UNION ALL
SELECT 'dst_host_srv_rerror_rate' AS column, quantile_cont(CAST(dst_host_srv_rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records
) q
