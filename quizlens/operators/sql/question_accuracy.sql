WITH {responses}
SELECT question, CAST(count(*) AS BIGINT) AS n,
       100.0 * (count(*) FILTER (WHERE is_correct)) / count(*) AS pct_correct
FROM r WHERE is_correct IS NOT NULL AND question IS NOT NULL GROUP BY question
