-- Duration bucket of every record.
SELECT rec_id, connection_category FROM cleaned_data
