SELECT regexp_extract(status, '^(.*)_FAILED$', 1) AS stage, regexp_extract(description, '^[^\r\n]*') AS reason,
       CAST(count(*) AS BIGINT) AS files, max(updated) AS latest
FROM file_ledger WHERE status LIKE '%\_FAILED' ESCAPE '\' GROUP BY ALL
