-- The logged counters of the preparation run.
SELECT TRUE AS log_present,
  CAST(((SELECT COUNT(*) FROM labeled_connections) + (SELECT COUNT(*) FROM unlabeled_connections)) - (SELECT COUNT(*) FROM cleaned_data) AS BIGINT) AS duplicates_removed,
  CAST((SELECT missing_cells FROM missing_counts) AS BIGINT) AS missing_values_found,
  CAST(((SELECT COUNT(*) FROM labeled_connections) + (SELECT COUNT(*) FROM unlabeled_connections)) AS BIGINT) AS total_records_before,
  CAST((SELECT COUNT(*) FROM cleaned_data) AS BIGINT) AS total_records_after
