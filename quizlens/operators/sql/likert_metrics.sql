WITH {responses},
m AS (
  SELECT 'role_clarity' AS construct, 'role clarity' AS label, 0 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('role')) OR contains(lower(question), lower('responsibilities')), FALSE)
  UNION ALL
  SELECT 'confidence_1' AS construct, 'confidence' AS label, 1 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('map security')) OR contains(lower(question), lower('privacy requirements')) OR contains(lower(question), lower('NIST 800‑53')), FALSE)
  UNION ALL
  SELECT 'confidence_2' AS construct, 'confidence' AS label, 2 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('detail/describe the key RMF roles')) OR contains(lower(question), lower('Authorizing Official')), FALSE)
  UNION ALL
  SELECT 'confidence_3' AS construct, 'confidence' AS label, 3 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('compose each section')) OR contains(lower(question), lower('system description')), FALSE)
  UNION ALL
  SELECT 'practical' AS construct, 'practical application' AS label, 4 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('improve')), FALSE)
  UNION ALL
  SELECT 'usefulness' AS construct, 'training usefulness' AS label, 5 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('useful')), FALSE)
  UNION ALL
  SELECT 'new_learning' AS construct, 'new learning' AS label, 6 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('learned something new')) OR contains(lower(question), lower('new information')), FALSE)
  UNION ALL
  SELECT 'recommendation' AS construct, 'training recommendation' AS label, 7 AS ord, timepoint, likert_score FROM r WHERE coalesce(contains(lower(question), lower('recommend')) OR contains(lower(question), lower('would recommend')), FALSE)
),
g AS (SELECT construct, label,
        avg(likert_score) FILTER (WHERE timepoint = 'pre') AS mb,
        avg(likert_score) FILTER (WHERE timepoint = 'post') AS ma,
        avg(CASE WHEN likert_score IN (3, 4) THEN 1 ELSE 0 END) FILTER (WHERE timepoint = 'pre' AND likert_score IS NOT NULL) AS tb,
        avg(CASE WHEN likert_score IN (3, 4) THEN 1 ELSE 0 END) FILTER (WHERE timepoint = 'post' AND likert_score IS NOT NULL) AS ta
      FROM m GROUP BY construct, label)
SELECT construct, label, round_even((mb) * 100, 0) / 100 + 0.0 AS mean_before, round_even((ma) * 100, 0) / 100 + 0.0 AS mean_after,
       round_even((100.0 * (ma - mb) / nullif(mb, 0)) * 100, 0) / 100 + 0.0 AS pct_increase,
       round_even((100.0 * tb) * 100, 0) / 100 + 0.0 AS top_box_before, round_even((100.0 * ta) * 100, 0) / 100 + 0.0 AS top_box_after
FROM g
