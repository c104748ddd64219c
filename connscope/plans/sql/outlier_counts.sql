-- Values strictly outside the fences, per numeric column.
SELECT 'duration' AS column, COUNT(CASE WHEN CAST(p.duration AS DOUBLE) < b.lo OR CAST(p.duration AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(duration AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(duration AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'src_bytes' AS column, COUNT(CASE WHEN CAST(p.src_bytes AS DOUBLE) < b.lo OR CAST(p.src_bytes AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(src_bytes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(src_bytes AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_bytes' AS column, COUNT(CASE WHEN CAST(p.dst_bytes AS DOUBLE) < b.lo OR CAST(p.dst_bytes AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_bytes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_bytes AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'land' AS column, COUNT(CASE WHEN CAST(p.land AS DOUBLE) < b.lo OR CAST(p.land AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(land AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(land AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'wrong_fragment' AS column, COUNT(CASE WHEN CAST(p.wrong_fragment AS DOUBLE) < b.lo OR CAST(p.wrong_fragment AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(wrong_fragment AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(wrong_fragment AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'urgent' AS column, COUNT(CASE WHEN CAST(p.urgent AS DOUBLE) < b.lo OR CAST(p.urgent AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(urgent AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(urgent AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'hot' AS column, COUNT(CASE WHEN CAST(p.hot AS DOUBLE) < b.lo OR CAST(p.hot AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(hot AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(hot AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'num_failed_logins' AS column, COUNT(CASE WHEN CAST(p.num_failed_logins AS DOUBLE) < b.lo OR CAST(p.num_failed_logins AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(num_failed_logins AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_failed_logins AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'logged_in' AS column, COUNT(CASE WHEN CAST(p.logged_in AS DOUBLE) < b.lo OR CAST(p.logged_in AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(logged_in AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(logged_in AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'num_compromised' AS column, COUNT(CASE WHEN CAST(p.num_compromised AS DOUBLE) < b.lo OR CAST(p.num_compromised AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(num_compromised AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_compromised AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'root_shell' AS column, COUNT(CASE WHEN CAST(p.root_shell AS DOUBLE) < b.lo OR CAST(p.root_shell AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(root_shell AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(root_shell AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'su_attempted' AS column, COUNT(CASE WHEN CAST(p.su_attempted AS DOUBLE) < b.lo OR CAST(p.su_attempted AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(su_attempted AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(su_attempted AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'num_root' AS column, COUNT(CASE WHEN CAST(p.num_root AS DOUBLE) < b.lo OR CAST(p.num_root AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(num_root AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_root AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'num_file_creations' AS column, COUNT(CASE WHEN CAST(p.num_file_creations AS DOUBLE) < b.lo OR CAST(p.num_file_creations AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(num_file_creations AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_file_creations AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'num_shells' AS column, COUNT(CASE WHEN CAST(p.num_shells AS DOUBLE) < b.lo OR CAST(p.num_shells AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(num_shells AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_shells AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'num_access_files' AS column, COUNT(CASE WHEN CAST(p.num_access_files AS DOUBLE) < b.lo OR CAST(p.num_access_files AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(num_access_files AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_access_files AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'num_outbound_cmds' AS column, COUNT(CASE WHEN CAST(p.num_outbound_cmds AS DOUBLE) < b.lo OR CAST(p.num_outbound_cmds AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(num_outbound_cmds AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_outbound_cmds AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'is_host_login' AS column, COUNT(CASE WHEN CAST(p.is_host_login AS DOUBLE) < b.lo OR CAST(p.is_host_login AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(is_host_login AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(is_host_login AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'is_guest_login' AS column, COUNT(CASE WHEN CAST(p.is_guest_login AS DOUBLE) < b.lo OR CAST(p.is_guest_login AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(is_guest_login AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(is_guest_login AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'count' AS column, COUNT(CASE WHEN CAST(p.count AS DOUBLE) < b.lo OR CAST(p.count AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(count AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'srv_count' AS column, COUNT(CASE WHEN CAST(p.srv_count AS DOUBLE) < b.lo OR CAST(p.srv_count AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(srv_count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_count AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_count' AS column, COUNT(CASE WHEN CAST(p.dst_host_count AS DOUBLE) < b.lo OR CAST(p.dst_host_count AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_count AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_srv_count' AS column, COUNT(CASE WHEN CAST(p.dst_host_srv_count AS DOUBLE) < b.lo OR CAST(p.dst_host_srv_count AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_srv_count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_count AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'serror_rate' AS column, COUNT(CASE WHEN CAST(p.serror_rate AS DOUBLE) < b.lo OR CAST(p.serror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'srv_serror_rate' AS column, COUNT(CASE WHEN CAST(p.srv_serror_rate AS DOUBLE) < b.lo OR CAST(p.srv_serror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(srv_serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'rerror_rate' AS column, COUNT(CASE WHEN CAST(p.rerror_rate AS DOUBLE) < b.lo OR CAST(p.rerror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'srv_rerror_rate' AS column, COUNT(CASE WHEN CAST(p.srv_rerror_rate AS DOUBLE) < b.lo OR CAST(p.srv_rerror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(srv_rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'same_srv_rate' AS column, COUNT(CASE WHEN CAST(p.same_srv_rate AS DOUBLE) < b.lo OR CAST(p.same_srv_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(same_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(same_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'diff_srv_rate' AS column, COUNT(CASE WHEN CAST(p.diff_srv_rate AS DOUBLE) < b.lo OR CAST(p.diff_srv_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(diff_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(diff_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'srv_diff_host_rate' AS column, COUNT(CASE WHEN CAST(p.srv_diff_host_rate AS DOUBLE) < b.lo OR CAST(p.srv_diff_host_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(srv_diff_host_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(srv_diff_host_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_same_srv_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_same_srv_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_same_srv_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_same_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_same_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_diff_srv_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_diff_srv_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_diff_srv_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_diff_srv_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_diff_srv_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_same_src_port_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_same_src_port_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_same_src_port_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_same_src_port_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_same_src_port_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_srv_diff_host_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_srv_diff_host_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_srv_diff_host_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_srv_diff_host_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_diff_host_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_serror_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_serror_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_serror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_srv_serror_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_srv_serror_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_srv_serror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_srv_serror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_serror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_rerror_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_rerror_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_rerror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
UNION ALL
SELECT 'dst_host_srv_rerror_rate' AS column, COUNT(CASE WHEN CAST(p.dst_host_srv_rerror_rate AS DOUBLE) < b.lo OR CAST(p.dst_host_srv_rerror_rate AS DOUBLE) > b.hi THEN 1 END) AS outliers FROM parsed_records p, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (SELECT quantile_cont(CAST(dst_host_srv_rerror_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(dst_host_srv_rerror_rate AS DOUBLE), 0.75) AS q3 FROM parsed_records)) b
