SELECT id, source_system, source_row_number, raw_payload, reason FROM ${conformed_rows} WHERE reason IS NOT NULL
