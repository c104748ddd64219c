-- Trimmed, lowercased categorical columns.
SELECT rec_id, protocol_type, service, flag, class FROM parsed_records
