WITH {responses},
c AS (SELECT player, timepoint, likert_score, count(*) AS n FROM r
      WHERE likert_score IS NOT NULL AND coalesce(contains(lower(question), 'role'), FALSE)
      GROUP BY player, timepoint, likert_score),
pairs AS (SELECT b.player, b.likert_score AS before, a.likert_score AS after, b.n * a.n AS pairs,
                 a.likert_score > b.likert_score AS improved
          FROM c b JOIN c a ON b.player IS NOT DISTINCT FROM a.player
          WHERE b.timepoint = 'pre' AND a.timepoint = 'post')
SELECT CAST(coalesce(sum(pairs), 0) AS BIGINT) AS pairs,
       round_even((100.0 * sum(CASE WHEN improved THEN pairs ELSE 0 END) / nullif(sum(pairs), 0)) * 100, 0) / 100 + 0.0 AS pct_improved
FROM pairs
