WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, length, modification_time
           FROM export_files)
SELECT path, file_name, lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS extension, length, modification_time
FROM f
WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('xlsx', 'xls')
  AND contains(lower(file_name), 'kahoot') AND NOT starts_with(file_name, '~$')
