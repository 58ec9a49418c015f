WITH {responses},
k AS (SELECT * FROM r WHERE timepoint = 'post' AND is_correct IS NOT NULL AND player IS NOT NULL),
v AS (SELECT 'role' AS attribute, role AS value, topic, player, is_correct FROM k
      UNION ALL SELECT 'team', team, topic, player, is_correct FROM k
      UNION ALL SELECT 'experience', experience, topic, player, is_correct FROM k),
p AS (SELECT attribute, value, topic, player, count(*) AS n, count(*) FILTER (WHERE is_correct) AS c FROM v GROUP BY ALL)
SELECT attribute, value, topic, count(*) AS players, round_even(100.0 * sum(c) / sum(n) * 100, 0) / 100 AS pct_correct,
       count(*) FILTER (WHERE 100 * c < 80 * n) AS players_below,
       round_even(100.0 * (count(*) FILTER (WHERE 100 * c < 80 * n)) / count(*) * 100, 0) / 100 AS pct_below
FROM p GROUP BY attribute, value, topic
