SELECT * EXCLUDE (file_name, line_no) FROM $stream_ledger_load
