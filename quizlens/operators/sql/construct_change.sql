WITH {responses},
cc AS (SELECT player, avg(likert_score) FILTER (WHERE timepoint = 'pre') AS mean_pre,
              avg(likert_score) FILTER (WHERE timepoint = 'post') AS mean_post
       FROM r WHERE likert_score IS NOT NULL AND player IS NOT NULL AND coalesce(contains(lower(question), lower('map security')) OR contains(lower(question), lower('privacy requirements')) OR contains(lower(question), lower('NIST 800‑53')) OR contains(lower(question), lower('detail/describe the key RMF roles')) OR contains(lower(question), lower('Authorizing Official')) OR contains(lower(question), lower('compose each section')) OR contains(lower(question), lower('system description')), FALSE)
       GROUP BY player)
SELECT player, mean_pre, mean_post, mean_post - mean_pre AS change FROM cc
