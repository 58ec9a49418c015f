WITH {responses},
p AS (
  SELECT 'confidence_1' AS construct, file_name, row_no, player, likert_score FROM r WHERE likert_score IS NOT NULL AND timepoint = 'post' AND coalesce(contains(lower(question), lower('map security')) OR contains(lower(question), lower('privacy requirements')) OR contains(lower(question), lower('NIST 800‑53')), FALSE)
  UNION ALL
  SELECT 'confidence_2' AS construct, file_name, row_no, player, likert_score FROM r WHERE likert_score IS NOT NULL AND timepoint = 'post' AND coalesce(contains(lower(question), lower('detail/describe the key RMF roles')) OR contains(lower(question), lower('Authorizing Official')), FALSE)
  UNION ALL
  SELECT 'confidence_3' AS construct, file_name, row_no, player, likert_score FROM r WHERE likert_score IS NOT NULL AND timepoint = 'post' AND coalesce(contains(lower(question), lower('compose each section')) OR contains(lower(question), lower('system description')), FALSE)
),
t AS (SELECT CAST(count(*) AS BIGINT) AS n_scores, ceil(avg(likert_score) / 0.5) * 0.5 AS target FROM p),
pp AS (SELECT player, avg(likert_score) AS mp FROM r
       WHERE likert_score IS NOT NULL AND timepoint = 'post' AND player IS NOT NULL AND coalesce(contains(lower(question), lower('map security')) OR contains(lower(question), lower('privacy requirements')) OR contains(lower(question), lower('NIST 800‑53')) OR contains(lower(question), lower('detail/describe the key RMF roles')) OR contains(lower(question), lower('Authorizing Official')) OR contains(lower(question), lower('compose each section')) OR contains(lower(question), lower('system description')), FALSE)
       GROUP BY player)
SELECT CAST(t.target AS DOUBLE) AS target, CAST((SELECT count(*) FROM pp) AS BIGINT) AS n_players,
       CASE WHEN t.target IS NOT NULL THEN
         round_even((100.0 * (SELECT avg(CASE WHEN mp >= t.target THEN 1 ELSE 0 END) FROM pp)) * 100, 0) / 100 + 0.0 END AS pct_meeting
FROM t
