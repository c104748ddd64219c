-- Share of non-null cells in percent.
SELECT round_even((COUNT(*) * 49 - COALESCE(SUM(CASE WHEN protocol_type IS NULL THEN 1 ELSE 0 END + CASE WHEN service IS NULL THEN 1 ELSE 0 END + CASE WHEN flag IS NULL THEN 1 ELSE 0 END + CASE WHEN class IS NULL THEN 1 ELSE 0 END + CASE WHEN duration IS NULL THEN 1 ELSE 0 END + CASE WHEN src_bytes IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_bytes IS NULL THEN 1 ELSE 0 END + CASE WHEN land IS NULL THEN 1 ELSE 0 END + CASE WHEN wrong_fragment IS NULL THEN 1 ELSE 0 END + CASE WHEN urgent IS NULL THEN 1 ELSE 0 END + CASE WHEN hot IS NULL THEN 1 ELSE 0 END + CASE WHEN num_failed_logins IS NULL THEN 1 ELSE 0 END + CASE WHEN logged_in IS NULL THEN 1 ELSE 0 END + CASE WHEN num_compromised IS NULL THEN 1 ELSE 0 END + CASE WHEN root_shell IS NULL THEN 1 ELSE 0 END + CASE WHEN su_attempted IS NULL THEN 1 ELSE 0 END + CASE WHEN num_root IS NULL THEN 1 ELSE 0 END + CASE WHEN num_file_creations IS NULL THEN 1 ELSE 0 END + CASE WHEN num_shells IS NULL THEN 1 ELSE 0 END + CASE WHEN num_access_files IS NULL THEN 1 ELSE 0 END + CASE WHEN num_outbound_cmds IS NULL THEN 1 ELSE 0 END + CASE WHEN is_host_login IS NULL THEN 1 ELSE 0 END + CASE WHEN is_guest_login IS NULL THEN 1 ELSE 0 END + CASE WHEN count IS NULL THEN 1 ELSE 0 END + CASE WHEN srv_count IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_count IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_srv_count IS NULL THEN 1 ELSE 0 END + CASE WHEN serror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN srv_serror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN rerror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN srv_rerror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN same_srv_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN diff_srv_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN srv_diff_host_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_same_srv_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_diff_srv_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_same_src_port_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_srv_diff_host_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_serror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_srv_serror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_rerror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN dst_host_srv_rerror_rate IS NULL THEN 1 ELSE 0 END + CASE WHEN total_traffic IS NULL THEN 1 ELSE 0 END + CASE WHEN traffic_category IS NULL THEN 1 ELSE 0 END + CASE WHEN threat_level IS NULL THEN 1 ELSE 0 END + CASE WHEN connection_category IS NULL THEN 1 ELSE 0 END + CASE WHEN risk_score IS NULL THEN 1 ELSE 0 END + CASE WHEN attack_severity IS NULL THEN 1 ELSE 0 END + CASE WHEN record_index IS NULL THEN 1 ELSE 0 END), 0)) * 1000.0::DOUBLE / NULLIF(COUNT(*) * 49, 0), 0) / 10 AS completeness_pct FROM cleaned_data
