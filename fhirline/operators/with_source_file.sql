SELECT path AS abs_file_name, regexp_extract(path, '[^/]*$') AS file_name FROM landed_files
