-- Position of every record in file order.
SELECT rec_id, record_index FROM cleaned_data
