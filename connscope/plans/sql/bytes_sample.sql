-- Repeatable sample of 2500 rows.
SELECT record_index, src_bytes, dst_bytes, class FROM cleaned_data  ORDER BY md5('42:' || CAST(record_index AS VARCHAR)), record_index LIMIT 2500
