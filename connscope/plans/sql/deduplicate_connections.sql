-- Kept raw records after dropping repeats.
SELECT * FROM deduplicated_records
