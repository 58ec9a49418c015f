WITH {responses}
SELECT session, timepoint, topic, CAST(count(*) AS BIGINT) AS n,
       round_even((100.0 * (count(*) FILTER (WHERE is_correct)) / count(*)) * 100, 0) / 100 + 0.0 AS pct_correct
FROM r WHERE is_correct IS NOT NULL GROUP BY session, timepoint, topic
