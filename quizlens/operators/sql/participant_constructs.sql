WITH {responses}
SELECT player, session, session_name, timepoint,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('role')), FALSE)) AS role_clarity,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('confidence')) OR contains(lower(question), lower('map security')) OR contains(lower(question), lower('rmf roles')) OR contains(lower(question), lower('system description')), FALSE)) AS confidence,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('improve')), FALSE)) AS practical,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('useful')), FALSE)) AS usefulness,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('learned something new')), FALSE)) AS new_learning,
  avg(likert_score) FILTER (WHERE coalesce(contains(lower(question), lower('recommend')), FALSE)) AS recommendation
FROM r WHERE player IS NOT NULL GROUP BY player, session, session_name, timepoint
