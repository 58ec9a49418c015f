WITH {responses},
a AS (
  SELECT player, session, session_name, timepoint,
         max(total_points) AS final_score,
         count(is_correct) AS total_questions,
         count(*) FILTER (WHERE is_correct) AS num_correct,
         round_even(100.0 * (count(*) FILTER (WHERE is_correct)) / nullif(count(is_correct), 0) * 100, 0) / 100 + 0.0 AS pct_correct,
         avg(answer_time_sec) AS avg_answer_time_sec
  FROM r WHERE player IS NOT NULL
  GROUP BY player, session, session_name, timepoint
),
k AS (SELECT r.player, r.session, r.timepoint, r.question, CASE WHEN r.is_correct THEN 1.0 ELSE 0.0 END AS x,
             a.pct_correct AS y
      FROM r JOIN a ON r.player = a.player AND r.session = a.session AND r.timepoint = a.timepoint
      WHERE r.is_correct IS NOT NULL AND r.question IS NOT NULL)
SELECT question, CAST(count(*) AS BIGINT) AS n,
       round_even(100.0 * avg(x) * 100, 0) / 100 + 0.0 AS pct_correct,
       CASE WHEN isnan(corr(x, y)) THEN NULL ELSE corr(x, y) END AS discrimination
FROM k GROUP BY question
