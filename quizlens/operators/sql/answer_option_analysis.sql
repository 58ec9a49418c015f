WITH {responses},
k AS (SELECT * FROM r WHERE is_correct IS NOT NULL),
a AS (SELECT player, session, timepoint,
             round_even(100.0 * (count(*) FILTER (WHERE is_correct)) / count(*) * 100, 0) / 100 AS pct
      FROM k WHERE player IS NOT NULL GROUP BY ALL),
q AS (SELECT question, count(*) FILTER (WHERE timepoint = 'pre') AS pre, count(*) FILTER (WHERE timepoint = 'post') AS post
      FROM k WHERE question IS NOT NULL GROUP BY question)
SELECT question, answer, count(*) FILTER (WHERE timepoint = 'pre') AS n_pre, count(*) FILTER (WHERE timepoint = 'post') AS n_post,
       100.0 * (count(*) FILTER (WHERE timepoint = 'pre')) / nullif(any_value(q.pre), 0) AS share_pre,
       100.0 * (count(*) FILTER (WHERE timepoint = 'post')) / nullif(any_value(q.post), 0) AS share_post,
       count(*) FILTER (WHERE is_correct) AS n_correct, avg(a.pct) AS mean_attempt_pct
FROM k JOIN q USING (question) LEFT JOIN a USING (player, session, timepoint) GROUP BY question, answer
