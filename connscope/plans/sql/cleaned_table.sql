-- The cleaned, scored table under the default cap policy, in portable SQL.
-- Reads the relation parsed_records.
WITH fences AS (
  SELECT
    quantile_cont(CAST(duration AS DOUBLE), 0.25) AS duration_q1, quantile_cont(CAST(duration AS DOUBLE), 0.75) AS duration_q3,
    quantile_cont(CAST(src_bytes AS DOUBLE), 0.25) AS src_bytes_q1, quantile_cont(CAST(src_bytes AS DOUBLE), 0.75) AS src_bytes_q3,
    quantile_cont(CAST(dst_bytes AS DOUBLE), 0.25) AS dst_bytes_q1, quantile_cont(CAST(dst_bytes AS DOUBLE), 0.75) AS dst_bytes_q3,
    quantile_cont(CAST(land AS DOUBLE), 0.25) AS land_q1, quantile_cont(CAST(land AS DOUBLE), 0.75) AS land_q3,
    quantile_cont(CAST(wrong_fragment AS DOUBLE), 0.25) AS wrong_fragment_q1, quantile_cont(CAST(wrong_fragment AS DOUBLE), 0.75) AS wrong_fragment_q3,
    quantile_cont(CAST(urgent AS DOUBLE), 0.25) AS urgent_q1, quantile_cont(CAST(urgent AS DOUBLE), 0.75) AS urgent_q3,
    quantile_cont(CAST(hot AS DOUBLE), 0.25) AS hot_q1, quantile_cont(CAST(hot AS DOUBLE), 0.75) AS hot_q3,
    quantile_cont(CAST(num_failed_logins AS DOUBLE), 0.25) AS num_failed_logins_q1, quantile_cont(CAST(num_failed_logins AS DOUBLE), 0.75) AS num_failed_logins_q3,
    quantile_cont(CAST(logged_in AS DOUBLE), 0.25) AS logged_in_q1, quantile_cont(CAST(logged_in AS DOUBLE), 0.75) AS logged_in_q3,
    quantile_cont(CAST(num_compromised AS DOUBLE), 0.25) AS num_compromised_q1, quantile_cont(CAST(num_compromised AS DOUBLE), 0.75) AS num_compromised_q3,
    quantile_cont(CAST(root_shell AS DOUBLE), 0.25) AS root_shell_q1, quantile_cont(CAST(root_shell AS DOUBLE), 0.75) AS root_shell_q3,
    quantile_cont(CAST(su_attempted AS DOUBLE), 0.25) AS su_attempted_q1, quantile_cont(CAST(su_attempted AS DOUBLE), 0.75) AS su_attempted_q3,
    quantile_cont(CAST(num_root AS DOUBLE), 0.25) AS num_root_q1, quantile_cont(CAST(num_root AS DOUBLE), 0.75) AS num_root_q3,
    quantile_cont(CAST(num_file_creations AS DOUBLE), 0.25) AS num_file_creations_q1, quantile_cont(CAST(num_file_creations AS DOUBLE), 0.75) AS num_file_creations_q3,
    quantile_cont(CAST(num_shells AS DOUBLE), 0.25) AS num_shells_q1, quantile_cont(CAST(num_shells AS DOUBLE), 0.75) AS num_shells_q3,
    quantile_cont(CAST(num_access_files AS DOUBLE), 0.25) AS num_access_files_q1, quantile_cont(CAST(num_access_files AS DOUBLE), 0.75) AS num_access_files_q3,
    quantile_cont(CAST(num_outbound_cmds AS DOUBLE), 0.25) AS num_outbound_cmds_q1, quantile_cont(CAST(num_outbound_cmds AS DOUBLE), 0.75) AS num_outbound_cmds_q3,
    quantile_cont(CAST(is_host_login AS DOUBLE), 0.25) AS is_host_login_q1, quantile_cont(CAST(is_host_login AS DOUBLE), 0.75) AS is_host_login_q3,
    quantile_cont(CAST(is_guest_login AS DOUBLE), 0.25) AS is_guest_login_q1, quantile_cont(CAST(is_guest_login AS DOUBLE), 0.75) AS is_guest_login_q3,
    quantile_cont(CAST(count AS DOUBLE), 0.25) AS count_q1, quantile_cont(CAST(count AS DOUBLE), 0.75) AS count_q3,
    quantile_cont(CAST(srv_count AS DOUBLE), 0.25) AS srv_count_q1, quantile_cont(CAST(srv_count AS DOUBLE), 0.75) AS srv_count_q3,
    quantile_cont(CAST(dst_host_count AS DOUBLE), 0.25) AS dst_host_count_q1, quantile_cont(CAST(dst_host_count AS DOUBLE), 0.75) AS dst_host_count_q3,
    quantile_cont(CAST(dst_host_srv_count AS DOUBLE), 0.25) AS dst_host_srv_count_q1, quantile_cont(CAST(dst_host_srv_count AS DOUBLE), 0.75) AS dst_host_srv_count_q3,
    quantile_cont(CAST(serror_rate AS DOUBLE), 0.25) AS serror_rate_q1, quantile_cont(CAST(serror_rate AS DOUBLE), 0.75) AS serror_rate_q3,
    quantile_cont(CAST(srv_serror_rate AS DOUBLE), 0.25) AS srv_serror_rate_q1, quantile_cont(CAST(srv_serror_rate AS DOUBLE), 0.75) AS srv_serror_rate_q3,
    quantile_cont(CAST(rerror_rate AS DOUBLE), 0.25) AS rerror_rate_q1, quantile_cont(CAST(rerror_rate AS DOUBLE), 0.75) AS rerror_rate_q3,
    quantile_cont(CAST(srv_rerror_rate AS DOUBLE), 0.25) AS srv_rerror_rate_q1, quantile_cont(CAST(srv_rerror_rate AS DOUBLE), 0.75) AS srv_rerror_rate_q3,
    quantile_cont(CAST(same_srv_rate AS DOUBLE), 0.25) AS same_srv_rate_q1, quantile_cont(CAST(same_srv_rate AS DOUBLE), 0.75) AS same_srv_rate_q3,
    quantile_cont(CAST(diff_srv_rate AS DOUBLE), 0.25) AS diff_srv_rate_q1, quantile_cont(CAST(diff_srv_rate AS DOUBLE), 0.75) AS diff_srv_rate_q3,
    quantile_cont(CAST(srv_diff_host_rate AS DOUBLE), 0.25) AS srv_diff_host_rate_q1, quantile_cont(CAST(srv_diff_host_rate AS DOUBLE), 0.75) AS srv_diff_host_rate_q3,
    quantile_cont(CAST(dst_host_same_srv_rate AS DOUBLE), 0.25) AS dst_host_same_srv_rate_q1, quantile_cont(CAST(dst_host_same_srv_rate AS DOUBLE), 0.75) AS dst_host_same_srv_rate_q3,
    quantile_cont(CAST(dst_host_diff_srv_rate AS DOUBLE), 0.25) AS dst_host_diff_srv_rate_q1, quantile_cont(CAST(dst_host_diff_srv_rate AS DOUBLE), 0.75) AS dst_host_diff_srv_rate_q3,
    quantile_cont(CAST(dst_host_same_src_port_rate AS DOUBLE), 0.25) AS dst_host_same_src_port_rate_q1, quantile_cont(CAST(dst_host_same_src_port_rate AS DOUBLE), 0.75) AS dst_host_same_src_port_rate_q3,
    quantile_cont(CAST(dst_host_srv_diff_host_rate AS DOUBLE), 0.25) AS dst_host_srv_diff_host_rate_q1, quantile_cont(CAST(dst_host_srv_diff_host_rate AS DOUBLE), 0.75) AS dst_host_srv_diff_host_rate_q3,
    quantile_cont(CAST(dst_host_serror_rate AS DOUBLE), 0.25) AS dst_host_serror_rate_q1, quantile_cont(CAST(dst_host_serror_rate AS DOUBLE), 0.75) AS dst_host_serror_rate_q3,
    quantile_cont(CAST(dst_host_srv_serror_rate AS DOUBLE), 0.25) AS dst_host_srv_serror_rate_q1, quantile_cont(CAST(dst_host_srv_serror_rate AS DOUBLE), 0.75) AS dst_host_srv_serror_rate_q3,
    quantile_cont(CAST(dst_host_rerror_rate AS DOUBLE), 0.25) AS dst_host_rerror_rate_q1, quantile_cont(CAST(dst_host_rerror_rate AS DOUBLE), 0.75) AS dst_host_rerror_rate_q3,
    quantile_cont(CAST(dst_host_srv_rerror_rate AS DOUBLE), 0.25) AS dst_host_srv_rerror_rate_q1, quantile_cont(CAST(dst_host_srv_rerror_rate AS DOUBLE), 0.75) AS dst_host_srv_rerror_rate_q3
  FROM parsed_records
),
capped AS (
  SELECT rec_id, source_rank, protocol_type, service, flag, class,
    CASE WHEN CAST(duration AS DOUBLE) < (duration_q1 - 3 * (duration_q3 - duration_q1)) THEN (duration_q1 - 3 * (duration_q3 - duration_q1)) WHEN CAST(duration AS DOUBLE) > (duration_q3 + 3 * (duration_q3 - duration_q1)) THEN (duration_q3 + 3 * (duration_q3 - duration_q1)) ELSE CAST(duration AS DOUBLE) END AS duration,
    CASE WHEN CAST(src_bytes AS DOUBLE) < (src_bytes_q1 - 3 * (src_bytes_q3 - src_bytes_q1)) THEN (src_bytes_q1 - 3 * (src_bytes_q3 - src_bytes_q1)) WHEN CAST(src_bytes AS DOUBLE) > (src_bytes_q3 + 3 * (src_bytes_q3 - src_bytes_q1)) THEN (src_bytes_q3 + 3 * (src_bytes_q3 - src_bytes_q1)) ELSE CAST(src_bytes AS DOUBLE) END AS src_bytes,
    CASE WHEN CAST(dst_bytes AS DOUBLE) < (dst_bytes_q1 - 3 * (dst_bytes_q3 - dst_bytes_q1)) THEN (dst_bytes_q1 - 3 * (dst_bytes_q3 - dst_bytes_q1)) WHEN CAST(dst_bytes AS DOUBLE) > (dst_bytes_q3 + 3 * (dst_bytes_q3 - dst_bytes_q1)) THEN (dst_bytes_q3 + 3 * (dst_bytes_q3 - dst_bytes_q1)) ELSE CAST(dst_bytes AS DOUBLE) END AS dst_bytes,
    CASE WHEN CAST(land AS DOUBLE) < (land_q1 - 3 * (land_q3 - land_q1)) THEN (land_q1 - 3 * (land_q3 - land_q1)) WHEN CAST(land AS DOUBLE) > (land_q3 + 3 * (land_q3 - land_q1)) THEN (land_q3 + 3 * (land_q3 - land_q1)) ELSE CAST(land AS DOUBLE) END AS land,
    CASE WHEN CAST(wrong_fragment AS DOUBLE) < (wrong_fragment_q1 - 3 * (wrong_fragment_q3 - wrong_fragment_q1)) THEN (wrong_fragment_q1 - 3 * (wrong_fragment_q3 - wrong_fragment_q1)) WHEN CAST(wrong_fragment AS DOUBLE) > (wrong_fragment_q3 + 3 * (wrong_fragment_q3 - wrong_fragment_q1)) THEN (wrong_fragment_q3 + 3 * (wrong_fragment_q3 - wrong_fragment_q1)) ELSE CAST(wrong_fragment AS DOUBLE) END AS wrong_fragment,
    CASE WHEN CAST(urgent AS DOUBLE) < (urgent_q1 - 3 * (urgent_q3 - urgent_q1)) THEN (urgent_q1 - 3 * (urgent_q3 - urgent_q1)) WHEN CAST(urgent AS DOUBLE) > (urgent_q3 + 3 * (urgent_q3 - urgent_q1)) THEN (urgent_q3 + 3 * (urgent_q3 - urgent_q1)) ELSE CAST(urgent AS DOUBLE) END AS urgent,
    CASE WHEN CAST(hot AS DOUBLE) < (hot_q1 - 3 * (hot_q3 - hot_q1)) THEN (hot_q1 - 3 * (hot_q3 - hot_q1)) WHEN CAST(hot AS DOUBLE) > (hot_q3 + 3 * (hot_q3 - hot_q1)) THEN (hot_q3 + 3 * (hot_q3 - hot_q1)) ELSE CAST(hot AS DOUBLE) END AS hot,
    CASE WHEN CAST(num_failed_logins AS DOUBLE) < (num_failed_logins_q1 - 3 * (num_failed_logins_q3 - num_failed_logins_q1)) THEN (num_failed_logins_q1 - 3 * (num_failed_logins_q3 - num_failed_logins_q1)) WHEN CAST(num_failed_logins AS DOUBLE) > (num_failed_logins_q3 + 3 * (num_failed_logins_q3 - num_failed_logins_q1)) THEN (num_failed_logins_q3 + 3 * (num_failed_logins_q3 - num_failed_logins_q1)) ELSE CAST(num_failed_logins AS DOUBLE) END AS num_failed_logins,
    CASE WHEN CAST(logged_in AS DOUBLE) < (logged_in_q1 - 3 * (logged_in_q3 - logged_in_q1)) THEN (logged_in_q1 - 3 * (logged_in_q3 - logged_in_q1)) WHEN CAST(logged_in AS DOUBLE) > (logged_in_q3 + 3 * (logged_in_q3 - logged_in_q1)) THEN (logged_in_q3 + 3 * (logged_in_q3 - logged_in_q1)) ELSE CAST(logged_in AS DOUBLE) END AS logged_in,
    CASE WHEN CAST(num_compromised AS DOUBLE) < (num_compromised_q1 - 3 * (num_compromised_q3 - num_compromised_q1)) THEN (num_compromised_q1 - 3 * (num_compromised_q3 - num_compromised_q1)) WHEN CAST(num_compromised AS DOUBLE) > (num_compromised_q3 + 3 * (num_compromised_q3 - num_compromised_q1)) THEN (num_compromised_q3 + 3 * (num_compromised_q3 - num_compromised_q1)) ELSE CAST(num_compromised AS DOUBLE) END AS num_compromised,
    CASE WHEN CAST(root_shell AS DOUBLE) < (root_shell_q1 - 3 * (root_shell_q3 - root_shell_q1)) THEN (root_shell_q1 - 3 * (root_shell_q3 - root_shell_q1)) WHEN CAST(root_shell AS DOUBLE) > (root_shell_q3 + 3 * (root_shell_q3 - root_shell_q1)) THEN (root_shell_q3 + 3 * (root_shell_q3 - root_shell_q1)) ELSE CAST(root_shell AS DOUBLE) END AS root_shell,
    CASE WHEN CAST(su_attempted AS DOUBLE) < (su_attempted_q1 - 3 * (su_attempted_q3 - su_attempted_q1)) THEN (su_attempted_q1 - 3 * (su_attempted_q3 - su_attempted_q1)) WHEN CAST(su_attempted AS DOUBLE) > (su_attempted_q3 + 3 * (su_attempted_q3 - su_attempted_q1)) THEN (su_attempted_q3 + 3 * (su_attempted_q3 - su_attempted_q1)) ELSE CAST(su_attempted AS DOUBLE) END AS su_attempted,
    CASE WHEN CAST(num_root AS DOUBLE) < (num_root_q1 - 3 * (num_root_q3 - num_root_q1)) THEN (num_root_q1 - 3 * (num_root_q3 - num_root_q1)) WHEN CAST(num_root AS DOUBLE) > (num_root_q3 + 3 * (num_root_q3 - num_root_q1)) THEN (num_root_q3 + 3 * (num_root_q3 - num_root_q1)) ELSE CAST(num_root AS DOUBLE) END AS num_root,
    CASE WHEN CAST(num_file_creations AS DOUBLE) < (num_file_creations_q1 - 3 * (num_file_creations_q3 - num_file_creations_q1)) THEN (num_file_creations_q1 - 3 * (num_file_creations_q3 - num_file_creations_q1)) WHEN CAST(num_file_creations AS DOUBLE) > (num_file_creations_q3 + 3 * (num_file_creations_q3 - num_file_creations_q1)) THEN (num_file_creations_q3 + 3 * (num_file_creations_q3 - num_file_creations_q1)) ELSE CAST(num_file_creations AS DOUBLE) END AS num_file_creations,
    CASE WHEN CAST(num_shells AS DOUBLE) < (num_shells_q1 - 3 * (num_shells_q3 - num_shells_q1)) THEN (num_shells_q1 - 3 * (num_shells_q3 - num_shells_q1)) WHEN CAST(num_shells AS DOUBLE) > (num_shells_q3 + 3 * (num_shells_q3 - num_shells_q1)) THEN (num_shells_q3 + 3 * (num_shells_q3 - num_shells_q1)) ELSE CAST(num_shells AS DOUBLE) END AS num_shells,
    CASE WHEN CAST(num_access_files AS DOUBLE) < (num_access_files_q1 - 3 * (num_access_files_q3 - num_access_files_q1)) THEN (num_access_files_q1 - 3 * (num_access_files_q3 - num_access_files_q1)) WHEN CAST(num_access_files AS DOUBLE) > (num_access_files_q3 + 3 * (num_access_files_q3 - num_access_files_q1)) THEN (num_access_files_q3 + 3 * (num_access_files_q3 - num_access_files_q1)) ELSE CAST(num_access_files AS DOUBLE) END AS num_access_files,
    CASE WHEN CAST(num_outbound_cmds AS DOUBLE) < (num_outbound_cmds_q1 - 3 * (num_outbound_cmds_q3 - num_outbound_cmds_q1)) THEN (num_outbound_cmds_q1 - 3 * (num_outbound_cmds_q3 - num_outbound_cmds_q1)) WHEN CAST(num_outbound_cmds AS DOUBLE) > (num_outbound_cmds_q3 + 3 * (num_outbound_cmds_q3 - num_outbound_cmds_q1)) THEN (num_outbound_cmds_q3 + 3 * (num_outbound_cmds_q3 - num_outbound_cmds_q1)) ELSE CAST(num_outbound_cmds AS DOUBLE) END AS num_outbound_cmds,
    CASE WHEN CAST(is_host_login AS DOUBLE) < (is_host_login_q1 - 3 * (is_host_login_q3 - is_host_login_q1)) THEN (is_host_login_q1 - 3 * (is_host_login_q3 - is_host_login_q1)) WHEN CAST(is_host_login AS DOUBLE) > (is_host_login_q3 + 3 * (is_host_login_q3 - is_host_login_q1)) THEN (is_host_login_q3 + 3 * (is_host_login_q3 - is_host_login_q1)) ELSE CAST(is_host_login AS DOUBLE) END AS is_host_login,
    CASE WHEN CAST(is_guest_login AS DOUBLE) < (is_guest_login_q1 - 3 * (is_guest_login_q3 - is_guest_login_q1)) THEN (is_guest_login_q1 - 3 * (is_guest_login_q3 - is_guest_login_q1)) WHEN CAST(is_guest_login AS DOUBLE) > (is_guest_login_q3 + 3 * (is_guest_login_q3 - is_guest_login_q1)) THEN (is_guest_login_q3 + 3 * (is_guest_login_q3 - is_guest_login_q1)) ELSE CAST(is_guest_login AS DOUBLE) END AS is_guest_login,
    CASE WHEN CAST(count AS DOUBLE) < (count_q1 - 3 * (count_q3 - count_q1)) THEN (count_q1 - 3 * (count_q3 - count_q1)) WHEN CAST(count AS DOUBLE) > (count_q3 + 3 * (count_q3 - count_q1)) THEN (count_q3 + 3 * (count_q3 - count_q1)) ELSE CAST(count AS DOUBLE) END AS count,
    CASE WHEN CAST(srv_count AS DOUBLE) < (srv_count_q1 - 3 * (srv_count_q3 - srv_count_q1)) THEN (srv_count_q1 - 3 * (srv_count_q3 - srv_count_q1)) WHEN CAST(srv_count AS DOUBLE) > (srv_count_q3 + 3 * (srv_count_q3 - srv_count_q1)) THEN (srv_count_q3 + 3 * (srv_count_q3 - srv_count_q1)) ELSE CAST(srv_count AS DOUBLE) END AS srv_count,
    CASE WHEN CAST(dst_host_count AS DOUBLE) < (dst_host_count_q1 - 3 * (dst_host_count_q3 - dst_host_count_q1)) THEN (dst_host_count_q1 - 3 * (dst_host_count_q3 - dst_host_count_q1)) WHEN CAST(dst_host_count AS DOUBLE) > (dst_host_count_q3 + 3 * (dst_host_count_q3 - dst_host_count_q1)) THEN (dst_host_count_q3 + 3 * (dst_host_count_q3 - dst_host_count_q1)) ELSE CAST(dst_host_count AS DOUBLE) END AS dst_host_count,
    CASE WHEN CAST(dst_host_srv_count AS DOUBLE) < (dst_host_srv_count_q1 - 3 * (dst_host_srv_count_q3 - dst_host_srv_count_q1)) THEN (dst_host_srv_count_q1 - 3 * (dst_host_srv_count_q3 - dst_host_srv_count_q1)) WHEN CAST(dst_host_srv_count AS DOUBLE) > (dst_host_srv_count_q3 + 3 * (dst_host_srv_count_q3 - dst_host_srv_count_q1)) THEN (dst_host_srv_count_q3 + 3 * (dst_host_srv_count_q3 - dst_host_srv_count_q1)) ELSE CAST(dst_host_srv_count AS DOUBLE) END AS dst_host_srv_count,
    CASE WHEN CAST(serror_rate AS DOUBLE) < (serror_rate_q1 - 3 * (serror_rate_q3 - serror_rate_q1)) THEN (serror_rate_q1 - 3 * (serror_rate_q3 - serror_rate_q1)) WHEN CAST(serror_rate AS DOUBLE) > (serror_rate_q3 + 3 * (serror_rate_q3 - serror_rate_q1)) THEN (serror_rate_q3 + 3 * (serror_rate_q3 - serror_rate_q1)) ELSE CAST(serror_rate AS DOUBLE) END AS serror_rate,
    CASE WHEN CAST(srv_serror_rate AS DOUBLE) < (srv_serror_rate_q1 - 3 * (srv_serror_rate_q3 - srv_serror_rate_q1)) THEN (srv_serror_rate_q1 - 3 * (srv_serror_rate_q3 - srv_serror_rate_q1)) WHEN CAST(srv_serror_rate AS DOUBLE) > (srv_serror_rate_q3 + 3 * (srv_serror_rate_q3 - srv_serror_rate_q1)) THEN (srv_serror_rate_q3 + 3 * (srv_serror_rate_q3 - srv_serror_rate_q1)) ELSE CAST(srv_serror_rate AS DOUBLE) END AS srv_serror_rate,
    CASE WHEN CAST(rerror_rate AS DOUBLE) < (rerror_rate_q1 - 3 * (rerror_rate_q3 - rerror_rate_q1)) THEN (rerror_rate_q1 - 3 * (rerror_rate_q3 - rerror_rate_q1)) WHEN CAST(rerror_rate AS DOUBLE) > (rerror_rate_q3 + 3 * (rerror_rate_q3 - rerror_rate_q1)) THEN (rerror_rate_q3 + 3 * (rerror_rate_q3 - rerror_rate_q1)) ELSE CAST(rerror_rate AS DOUBLE) END AS rerror_rate,
    CASE WHEN CAST(srv_rerror_rate AS DOUBLE) < (srv_rerror_rate_q1 - 3 * (srv_rerror_rate_q3 - srv_rerror_rate_q1)) THEN (srv_rerror_rate_q1 - 3 * (srv_rerror_rate_q3 - srv_rerror_rate_q1)) WHEN CAST(srv_rerror_rate AS DOUBLE) > (srv_rerror_rate_q3 + 3 * (srv_rerror_rate_q3 - srv_rerror_rate_q1)) THEN (srv_rerror_rate_q3 + 3 * (srv_rerror_rate_q3 - srv_rerror_rate_q1)) ELSE CAST(srv_rerror_rate AS DOUBLE) END AS srv_rerror_rate,
    CASE WHEN CAST(same_srv_rate AS DOUBLE) < (same_srv_rate_q1 - 3 * (same_srv_rate_q3 - same_srv_rate_q1)) THEN (same_srv_rate_q1 - 3 * (same_srv_rate_q3 - same_srv_rate_q1)) WHEN CAST(same_srv_rate AS DOUBLE) > (same_srv_rate_q3 + 3 * (same_srv_rate_q3 - same_srv_rate_q1)) THEN (same_srv_rate_q3 + 3 * (same_srv_rate_q3 - same_srv_rate_q1)) ELSE CAST(same_srv_rate AS DOUBLE) END AS same_srv_rate,
    CASE WHEN CAST(diff_srv_rate AS DOUBLE) < (diff_srv_rate_q1 - 3 * (diff_srv_rate_q3 - diff_srv_rate_q1)) THEN (diff_srv_rate_q1 - 3 * (diff_srv_rate_q3 - diff_srv_rate_q1)) WHEN CAST(diff_srv_rate AS DOUBLE) > (diff_srv_rate_q3 + 3 * (diff_srv_rate_q3 - diff_srv_rate_q1)) THEN (diff_srv_rate_q3 + 3 * (diff_srv_rate_q3 - diff_srv_rate_q1)) ELSE CAST(diff_srv_rate AS DOUBLE) END AS diff_srv_rate,
    CASE WHEN CAST(srv_diff_host_rate AS DOUBLE) < (srv_diff_host_rate_q1 - 3 * (srv_diff_host_rate_q3 - srv_diff_host_rate_q1)) THEN (srv_diff_host_rate_q1 - 3 * (srv_diff_host_rate_q3 - srv_diff_host_rate_q1)) WHEN CAST(srv_diff_host_rate AS DOUBLE) > (srv_diff_host_rate_q3 + 3 * (srv_diff_host_rate_q3 - srv_diff_host_rate_q1)) THEN (srv_diff_host_rate_q3 + 3 * (srv_diff_host_rate_q3 - srv_diff_host_rate_q1)) ELSE CAST(srv_diff_host_rate AS DOUBLE) END AS srv_diff_host_rate,
    CASE WHEN CAST(dst_host_same_srv_rate AS DOUBLE) < (dst_host_same_srv_rate_q1 - 3 * (dst_host_same_srv_rate_q3 - dst_host_same_srv_rate_q1)) THEN (dst_host_same_srv_rate_q1 - 3 * (dst_host_same_srv_rate_q3 - dst_host_same_srv_rate_q1)) WHEN CAST(dst_host_same_srv_rate AS DOUBLE) > (dst_host_same_srv_rate_q3 + 3 * (dst_host_same_srv_rate_q3 - dst_host_same_srv_rate_q1)) THEN (dst_host_same_srv_rate_q3 + 3 * (dst_host_same_srv_rate_q3 - dst_host_same_srv_rate_q1)) ELSE CAST(dst_host_same_srv_rate AS DOUBLE) END AS dst_host_same_srv_rate,
    CASE WHEN CAST(dst_host_diff_srv_rate AS DOUBLE) < (dst_host_diff_srv_rate_q1 - 3 * (dst_host_diff_srv_rate_q3 - dst_host_diff_srv_rate_q1)) THEN (dst_host_diff_srv_rate_q1 - 3 * (dst_host_diff_srv_rate_q3 - dst_host_diff_srv_rate_q1)) WHEN CAST(dst_host_diff_srv_rate AS DOUBLE) > (dst_host_diff_srv_rate_q3 + 3 * (dst_host_diff_srv_rate_q3 - dst_host_diff_srv_rate_q1)) THEN (dst_host_diff_srv_rate_q3 + 3 * (dst_host_diff_srv_rate_q3 - dst_host_diff_srv_rate_q1)) ELSE CAST(dst_host_diff_srv_rate AS DOUBLE) END AS dst_host_diff_srv_rate,
    CASE WHEN CAST(dst_host_same_src_port_rate AS DOUBLE) < (dst_host_same_src_port_rate_q1 - 3 * (dst_host_same_src_port_rate_q3 - dst_host_same_src_port_rate_q1)) THEN (dst_host_same_src_port_rate_q1 - 3 * (dst_host_same_src_port_rate_q3 - dst_host_same_src_port_rate_q1)) WHEN CAST(dst_host_same_src_port_rate AS DOUBLE) > (dst_host_same_src_port_rate_q3 + 3 * (dst_host_same_src_port_rate_q3 - dst_host_same_src_port_rate_q1)) THEN (dst_host_same_src_port_rate_q3 + 3 * (dst_host_same_src_port_rate_q3 - dst_host_same_src_port_rate_q1)) ELSE CAST(dst_host_same_src_port_rate AS DOUBLE) END AS dst_host_same_src_port_rate,
    CASE WHEN CAST(dst_host_srv_diff_host_rate AS DOUBLE) < (dst_host_srv_diff_host_rate_q1 - 3 * (dst_host_srv_diff_host_rate_q3 - dst_host_srv_diff_host_rate_q1)) THEN (dst_host_srv_diff_host_rate_q1 - 3 * (dst_host_srv_diff_host_rate_q3 - dst_host_srv_diff_host_rate_q1)) WHEN CAST(dst_host_srv_diff_host_rate AS DOUBLE) > (dst_host_srv_diff_host_rate_q3 + 3 * (dst_host_srv_diff_host_rate_q3 - dst_host_srv_diff_host_rate_q1)) THEN (dst_host_srv_diff_host_rate_q3 + 3 * (dst_host_srv_diff_host_rate_q3 - dst_host_srv_diff_host_rate_q1)) ELSE CAST(dst_host_srv_diff_host_rate AS DOUBLE) END AS dst_host_srv_diff_host_rate,
    CASE WHEN CAST(dst_host_serror_rate AS DOUBLE) < (dst_host_serror_rate_q1 - 3 * (dst_host_serror_rate_q3 - dst_host_serror_rate_q1)) THEN (dst_host_serror_rate_q1 - 3 * (dst_host_serror_rate_q3 - dst_host_serror_rate_q1)) WHEN CAST(dst_host_serror_rate AS DOUBLE) > (dst_host_serror_rate_q3 + 3 * (dst_host_serror_rate_q3 - dst_host_serror_rate_q1)) THEN (dst_host_serror_rate_q3 + 3 * (dst_host_serror_rate_q3 - dst_host_serror_rate_q1)) ELSE CAST(dst_host_serror_rate AS DOUBLE) END AS dst_host_serror_rate,
    CASE WHEN CAST(dst_host_srv_serror_rate AS DOUBLE) < (dst_host_srv_serror_rate_q1 - 3 * (dst_host_srv_serror_rate_q3 - dst_host_srv_serror_rate_q1)) THEN (dst_host_srv_serror_rate_q1 - 3 * (dst_host_srv_serror_rate_q3 - dst_host_srv_serror_rate_q1)) WHEN CAST(dst_host_srv_serror_rate AS DOUBLE) > (dst_host_srv_serror_rate_q3 + 3 * (dst_host_srv_serror_rate_q3 - dst_host_srv_serror_rate_q1)) THEN (dst_host_srv_serror_rate_q3 + 3 * (dst_host_srv_serror_rate_q3 - dst_host_srv_serror_rate_q1)) ELSE CAST(dst_host_srv_serror_rate AS DOUBLE) END AS dst_host_srv_serror_rate,
    CASE WHEN CAST(dst_host_rerror_rate AS DOUBLE) < (dst_host_rerror_rate_q1 - 3 * (dst_host_rerror_rate_q3 - dst_host_rerror_rate_q1)) THEN (dst_host_rerror_rate_q1 - 3 * (dst_host_rerror_rate_q3 - dst_host_rerror_rate_q1)) WHEN CAST(dst_host_rerror_rate AS DOUBLE) > (dst_host_rerror_rate_q3 + 3 * (dst_host_rerror_rate_q3 - dst_host_rerror_rate_q1)) THEN (dst_host_rerror_rate_q3 + 3 * (dst_host_rerror_rate_q3 - dst_host_rerror_rate_q1)) ELSE CAST(dst_host_rerror_rate AS DOUBLE) END AS dst_host_rerror_rate,
    CASE WHEN CAST(dst_host_srv_rerror_rate AS DOUBLE) < (dst_host_srv_rerror_rate_q1 - 3 * (dst_host_srv_rerror_rate_q3 - dst_host_srv_rerror_rate_q1)) THEN (dst_host_srv_rerror_rate_q1 - 3 * (dst_host_srv_rerror_rate_q3 - dst_host_srv_rerror_rate_q1)) WHEN CAST(dst_host_srv_rerror_rate AS DOUBLE) > (dst_host_srv_rerror_rate_q3 + 3 * (dst_host_srv_rerror_rate_q3 - dst_host_srv_rerror_rate_q1)) THEN (dst_host_srv_rerror_rate_q3 + 3 * (dst_host_srv_rerror_rate_q3 - dst_host_srv_rerror_rate_q1)) ELSE CAST(dst_host_srv_rerror_rate AS DOUBLE) END AS dst_host_srv_rerror_rate
  FROM parsed_records, fences
),
traffic AS (
  SELECT *, src_bytes + dst_bytes AS total_traffic FROM capped
),
cuts AS (
  SELECT quantile_cont(total_traffic, 0.33) AS c33, quantile_cont(total_traffic, 0.66) AS c66 FROM traffic
),
scored AS (
  SELECT rec_id, source_rank, protocol_type, service, flag, class, duration, src_bytes, dst_bytes, land, wrong_fragment, urgent, hot, num_failed_logins, logged_in, num_compromised, root_shell, su_attempted, num_root, num_file_creations, num_shells, num_access_files, num_outbound_cmds, is_host_login, is_guest_login, count, srv_count, dst_host_count, dst_host_srv_count, serror_rate, srv_serror_rate, rerror_rate, srv_rerror_rate, same_srv_rate, diff_srv_rate, srv_diff_host_rate, dst_host_same_srv_rate, dst_host_diff_srv_rate, dst_host_same_src_port_rate, dst_host_srv_diff_host_rate, dst_host_serror_rate, dst_host_srv_serror_rate, dst_host_rerror_rate, dst_host_srv_rerror_rate, total_traffic,
    CASE WHEN total_traffic <= c33 THEN 'Low Traffic' WHEN total_traffic <= c66 THEN 'Medium Traffic' ELSE 'High Traffic' END AS traffic_category,
    CASE WHEN (CASE WHEN class = 'anomaly' THEN 3 ELSE 0 END + CASE WHEN root_shell = 1 THEN 2 ELSE 0 END + CASE WHEN num_failed_logins > 0 THEN 1 ELSE 0 END + CASE WHEN wrong_fragment > 0 THEN 1 ELSE 0 END + CASE WHEN su_attempted > 0 THEN 1 ELSE 0 END + CASE WHEN serror_rate > 0.5 THEN 1 ELSE 0 END) >= 4 THEN 'High' WHEN (CASE WHEN class = 'anomaly' THEN 3 ELSE 0 END + CASE WHEN root_shell = 1 THEN 2 ELSE 0 END + CASE WHEN num_failed_logins > 0 THEN 1 ELSE 0 END + CASE WHEN wrong_fragment > 0 THEN 1 ELSE 0 END + CASE WHEN su_attempted > 0 THEN 1 ELSE 0 END + CASE WHEN serror_rate > 0.5 THEN 1 ELSE 0 END) >= 2 THEN 'Medium' ELSE 'Low' END AS threat_level,
    CASE WHEN duration = 0 THEN 'Instant' WHEN duration < 60 THEN 'Short' WHEN duration < 600 THEN 'Medium' ELSE 'Long' END AS connection_category,
    CAST(LEAST(CASE WHEN class = 'anomaly' THEN 40 ELSE 0 END + CASE WHEN root_shell <> 0 THEN 20 ELSE 0 END + CASE WHEN su_attempted <> 0 THEN 10 ELSE 0 END + CASE WHEN num_failed_logins > 0 THEN 10 ELSE 0 END + CASE WHEN wrong_fragment > 0 THEN 5 ELSE 0 END + CASE WHEN urgent > 0 THEN 10 ELSE 0 END + CASE WHEN serror_rate > 0.5 THEN 5 ELSE 0 END, 100) AS BIGINT) AS risk_score
  FROM traffic, cuts
)
SELECT row_number() OVER (ORDER BY source_rank, rec_id) - 1 AS record_index, rec_id, CAST(source_rank AS INTEGER) AS source_rank,
  protocol_type, service, flag, class, duration, src_bytes, dst_bytes, land, wrong_fragment, urgent, hot, num_failed_logins, logged_in, num_compromised, root_shell, su_attempted, num_root, num_file_creations, num_shells, num_access_files, num_outbound_cmds, is_host_login, is_guest_login, count, srv_count, dst_host_count, dst_host_srv_count, serror_rate, srv_serror_rate, rerror_rate, srv_rerror_rate, same_srv_rate, diff_srv_rate, srv_diff_host_rate, dst_host_same_srv_rate, dst_host_diff_srv_rate, dst_host_same_src_port_rate, dst_host_srv_diff_host_rate, dst_host_serror_rate, dst_host_srv_serror_rate, dst_host_rerror_rate, dst_host_srv_rerror_rate,
  total_traffic, traffic_category, threat_level, connection_category, risk_score,
  CASE WHEN risk_score >= 70 THEN 'Critical' WHEN risk_score >= 40 THEN 'High' WHEN risk_score >= 20 THEN 'Medium' ELSE 'Low' END AS attack_severity
FROM scored
