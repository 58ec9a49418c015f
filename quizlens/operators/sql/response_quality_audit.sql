WITH {responses},
x AS (SELECT source, file_name, row_no, player, question, exported_at, tot, secs,
             CASE WHEN source = 'quiz_sheets' AND (correct_incorrect IS NULL
                  OR lower(correct_incorrect) NOT IN ('correct', 'incorrect')) THEN 1 ELSE 0 END AS bv
      FROM typed)
SELECT source, file_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE player IS NULL) AS BIGINT) AS null_player,
       CAST(count(*) FILTER (WHERE question IS NULL) AS BIGINT) AS null_question,
       CAST(count(*) FILTER (WHERE tot IS NULL OR isinf(tot)) AS BIGINT) AS bad_total,
       CAST(count(*) FILTER (WHERE secs IS NULL OR isinf(secs)) AS BIGINT) AS bad_time,
       CAST(sum(bv) AS BIGINT) AS bad_verdict,
       CAST(count(*) - count(DISTINCT row_no) AS BIGINT) AS repeated_rows,
       min(exported_at) AS first_exported_at
FROM x GROUP BY source, file_name
