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
w AS (
  SELECT player, session, session_name,
    max(avg_answer_time_sec) FILTER (WHERE timepoint = 'post') AS avg_answer_time_sec_post,
    max(avg_answer_time_sec) FILTER (WHERE timepoint = 'pre') AS avg_answer_time_sec_pre,
    max(final_score) FILTER (WHERE timepoint = 'post') AS final_score_post,
    max(final_score) FILTER (WHERE timepoint = 'pre') AS final_score_pre,
    max(num_correct) FILTER (WHERE timepoint = 'post') AS num_correct_post,
    max(num_correct) FILTER (WHERE timepoint = 'pre') AS num_correct_pre,
    max(pct_correct) FILTER (WHERE timepoint = 'post') AS pct_correct_post,
    max(pct_correct) FILTER (WHERE timepoint = 'pre') AS pct_correct_pre,
    max(total_questions) FILTER (WHERE timepoint = 'post') AS total_questions_post,
    max(total_questions) FILTER (WHERE timepoint = 'pre') AS total_questions_pre
  FROM a GROUP BY player, session, session_name
),
p AS (
  SELECT player, session, timepoint,
    round_even(100.0 * ((rank() OVER (PARTITION BY timepoint ORDER BY final_score)) - 1
                        + (count(*) OVER (PARTITION BY timepoint, final_score) + 1) / 2.0)
               / count(*) OVER (PARTITION BY timepoint) * 100, 0) / 100 + 0.0 AS pct
  FROM a WHERE final_score IS NOT NULL
)
SELECT w.player, w.session, pb.pct AS percentile_before, pa.pct AS percentile_after
FROM w
LEFT JOIN p pb ON pb.player = w.player AND pb.session = w.session AND pb.timepoint = 'pre'
LEFT JOIN p pa ON pa.player = w.player AND pa.session = w.session AND pa.timepoint = 'post'
