-- Largest gap between the cumulative shares of labeled and unlabeled values, per numeric column.
WITH long AS (
  SELECT 'duration' AS name, CAST(duration AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'src_bytes' AS name, CAST(src_bytes AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_bytes' AS name, CAST(dst_bytes AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'land' AS name, CAST(land AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'wrong_fragment' AS name, CAST(wrong_fragment AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'urgent' AS name, CAST(urgent AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'hot' AS name, CAST(hot AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'num_failed_logins' AS name, CAST(num_failed_logins AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'logged_in' AS name, CAST(logged_in AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'num_compromised' AS name, CAST(num_compromised AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'root_shell' AS name, CAST(root_shell AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'su_attempted' AS name, CAST(su_attempted AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'num_root' AS name, CAST(num_root AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'num_file_creations' AS name, CAST(num_file_creations AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'num_shells' AS name, CAST(num_shells AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'num_access_files' AS name, CAST(num_access_files AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'num_outbound_cmds' AS name, CAST(num_outbound_cmds AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'is_host_login' AS name, CAST(is_host_login AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'is_guest_login' AS name, CAST(is_guest_login AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'count' AS name, CAST("count" AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'srv_count' AS name, CAST(srv_count AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_count' AS name, CAST(dst_host_count AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_srv_count' AS name, CAST(dst_host_srv_count AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'serror_rate' AS name, CAST(serror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'srv_serror_rate' AS name, CAST(srv_serror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'rerror_rate' AS name, CAST(rerror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'srv_rerror_rate' AS name, CAST(srv_rerror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'same_srv_rate' AS name, CAST(same_srv_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'diff_srv_rate' AS name, CAST(diff_srv_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'srv_diff_host_rate' AS name, CAST(srv_diff_host_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_same_srv_rate' AS name, CAST(dst_host_same_srv_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_diff_srv_rate' AS name, CAST(dst_host_diff_srv_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_same_src_port_rate' AS name, CAST(dst_host_same_src_port_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_srv_diff_host_rate' AS name, CAST(dst_host_srv_diff_host_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_serror_rate' AS name, CAST(dst_host_serror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_srv_serror_rate' AS name, CAST(dst_host_srv_serror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_rerror_rate' AS name, CAST(dst_host_rerror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
  UNION ALL   SELECT 'dst_host_srv_rerror_rate' AS name, CAST(dst_host_srv_rerror_rate AS DOUBLE) AS v, source_rank FROM parsed_records
),
counts AS (
  SELECT name, v, COUNT(CASE WHEN source_rank = 0 THEN 1 END) AS l, COUNT(CASE WHEN source_rank = 1 THEN 1 END) AS u
  FROM long GROUP BY name, v
),
shares AS (
  SELECT name,
    CAST(SUM(l) OVER (PARTITION BY name ORDER BY v) AS DOUBLE) / NULLIF(SUM(l) OVER (PARTITION BY name), 0) AS below_l,
    CAST(SUM(u) OVER (PARTITION BY name ORDER BY v) AS DOUBLE) / NULLIF(SUM(u) OVER (PARTITION BY name), 0) AS below_u
  FROM counts
)
SELECT name AS "column", MAX(abs(below_l - below_u)) AS max_gap FROM shares GROUP BY name
