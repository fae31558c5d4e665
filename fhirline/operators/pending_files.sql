SELECT * FROM file_ledger WHERE status = 'UPLOAD_SUCCESS'
