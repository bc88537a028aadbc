WITH marks AS (SELECT run_id, model, collision_id, label = prediction AS hit FROM valid_verdicts)
SELECT run_id, a.model AS model_a, b.model AS model_b,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM marks AS a JOIN marks AS b USING (run_id, collision_id)
WHERE a.model < b.model
GROUP BY run_id, a.model, b.model
