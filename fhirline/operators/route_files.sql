WITH f AS (SELECT path, CASE WHEN len(string_split(path, '/')) - 3 >= 1 THEN string_split(path, '/')[len(string_split(path, '/')) - 3] END AS file_format, CASE WHEN len(string_split(path, '/')) - 2 >= 1 THEN string_split(path, '/')[len(string_split(path, '/')) - 2] END AS process, CASE WHEN len(string_split(path, '/')) - 1 >= 1 THEN string_split(path, '/')[len(string_split(path, '/')) - 1] END AS subprocess
           FROM landed_files)
SELECT path, file_format, process, subprocess, concat_ws('/', file_format, process, subprocess) AS landing_dir,
       EXISTS (SELECT 1 FROM process_registry r WHERE r.process = f.process AND r.subprocess = f.subprocess) AS registered,
       coalesce(file_format = 'JSON' AND process = 'administration' AND subprocess = 'organization', false) AS supported
FROM f
