WITH {responses},
p AS (
  SELECT 'confidence_1' AS construct, file_name, row_no, player, likert_score FROM r WHERE likert_score IS NOT NULL AND timepoint = 'post' AND coalesce(contains(lower(question), lower('map security')) OR contains(lower(question), lower('privacy requirements')) OR contains(lower(question), lower('NIST 800‑53')), FALSE)
  UNION ALL
  SELECT 'confidence_2' AS construct, file_name, row_no, player, likert_score FROM r WHERE likert_score IS NOT NULL AND timepoint = 'post' AND coalesce(contains(lower(question), lower('detail/describe the key RMF roles')) OR contains(lower(question), lower('Authorizing Official')), FALSE)
  UNION ALL
  SELECT 'confidence_3' AS construct, file_name, row_no, player, likert_score FROM r WHERE likert_score IS NOT NULL AND timepoint = 'post' AND coalesce(contains(lower(question), lower('compose each section')) OR contains(lower(question), lower('system description')), FALSE)
)
SELECT construct, file_name, row_no, player, likert_score FROM p
