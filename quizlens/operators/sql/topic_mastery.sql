WITH {responses},
s AS (SELECT topic, player, (count(*) FILTER (WHERE is_correct)) / count(*)::DOUBLE AS share
      FROM r WHERE is_correct IS NOT NULL AND player IS NOT NULL GROUP BY topic, player)
SELECT topic, CAST(count(*) AS BIGINT) AS players, avg(share) AS avg_share,
       round_even((100.0 * avg(CASE WHEN 100.0 * share >= 80 THEN 1 ELSE 0 END)) * 100, 0) / 100 + 0.0 AS pct_meeting
FROM s GROUP BY topic
