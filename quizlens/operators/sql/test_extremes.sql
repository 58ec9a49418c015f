WITH {responses},
q AS (SELECT session, timepoint, question, count(*) AS n,
         100.0 * (count(*) FILTER (WHERE is_correct)) / count(*) AS pct_correct
  FROM r WHERE is_correct IS NOT NULL AND question IS NOT NULL GROUP BY session, timepoint, question),
h AS (SELECT session, timepoint, question, pct_correct,
        row_number() OVER (PARTITION BY session, timepoint ORDER BY pct_correct, question) AS rh,
        row_number() OVER (PARTITION BY session, timepoint ORDER BY pct_correct DESC, question) AS re
      FROM q),
x AS (SELECT hh.session, hh.timepoint, hh.question AS hq, round_even((hh.pct_correct) * 100, 0) / 100 + 0.0 AS hp,
             ee.question AS eq, round_even((ee.pct_correct) * 100, 0) / 100 + 0.0 AS ep
      FROM h hh JOIN h ee ON hh.session = ee.session AND hh.timepoint = ee.timepoint
      WHERE hh.rh = 1 AND ee.re = 1)
SELECT session, timepoint, hq AS hardest_question, hp AS hardest_pct,
       '"' || hq || '" (' || printf('%.2f', hp) || '%)' AS hardest_text,
       eq AS easiest_question, ep AS easiest_pct,
       '"' || eq || '" (' || printf('%.2f', ep) || '%)' AS easiest_text
FROM x
