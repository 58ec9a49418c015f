WITH {responses},
g AS (
  SELECT file_name, row_no, question,
    CAST(coalesce(contains(lower(question), 'map security') OR contains(lower(question), 'privacy requirements')
                  OR contains(lower(question), lower('NIST 800‑53')), FALSE) AS INTEGER)
  + CAST(coalesce(contains(lower(question), 'detail/describe the key rmf roles')
                  OR contains(lower(question), 'authorizing official'), FALSE) AS INTEGER)
  + CAST(coalesce(contains(lower(question), 'compose each section')
                  OR contains(lower(question), 'system description'), FALSE) AS INTEGER) AS n_groups
  FROM r
)
SELECT file_name, row_no, question, n_groups > 0 AS matched, n_groups FROM g
