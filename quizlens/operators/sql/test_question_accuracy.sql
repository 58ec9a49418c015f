WITH {responses},
q AS (SELECT session, timepoint, question, count(*) AS n,
         100.0 * (count(*) FILTER (WHERE is_correct)) / count(*) AS pct_correct
  FROM r WHERE is_correct IS NOT NULL AND question IS NOT NULL GROUP BY session, timepoint, question)
SELECT session, timepoint, question, CAST(n AS BIGINT) AS n, pct_correct FROM q
