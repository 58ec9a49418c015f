WITH {responses}
SELECT file_name, row_no, question,
       coalesce(contains(lower(question), 'role') OR contains(lower(question), 'responsibilities'), FALSE) AS matched
FROM r
