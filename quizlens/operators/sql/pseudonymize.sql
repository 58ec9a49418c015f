WITH p AS (SELECT player FROM quiz_sheets UNION SELECT player FROM survey_sheets)
SELECT player, substr(sha256(player), 1, 10) AS pseudonym FROM p
