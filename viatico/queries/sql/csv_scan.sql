WITH ${csv_tables}
SELECT file_id, record_no, column_name, cell FROM cells
