-- Repeatable sample of 1500 rows.
SELECT record_index, count, srv_count, class FROM cleaned_data  ORDER BY md5('1:' || CAST(record_index AS VARCHAR)), record_index LIMIT 1500
