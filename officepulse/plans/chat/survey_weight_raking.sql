-- uses: latest_cleaned_chats
WITH RECURSIVE cells AS (
    SELECT skill, device, count(*) AS respondents,
        count(*) FILTER (overall_experience IN ('Very good', 'Fairly good')) AS satisfied
    FROM latest_cleaned_chats
    WHERE skill IS NOT NULL AND device IS NOT NULL AND overall_experience <> ''
    GROUP BY ALL
), population AS (
    SELECT skill, device
    FROM latest_cleaned_chats
    WHERE skill IN (SELECT skill FROM cells) AND device IN (SELECT device FROM cells)
), steps AS (
    SELECT *, 0 AS step, 1::DOUBLE AS weight,
        (SELECT count(*) FROM population WHERE skill = cells.skill) AS skill_chats,
        (SELECT count(*) FROM population WHERE device = cells.device) AS device_chats
    FROM cells
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        weight * CASE step % 2
            WHEN 0 THEN skill_chats / sum(weight * respondents) OVER (PARTITION BY skill)
            ELSE device_chats / sum(weight * respondents) OVER (PARTITION BY device)
        END AS weight
    )
    FROM steps
    WHERE step < 100
)
SELECT skill, device, respondents, satisfied, weight, weight * satisfied AS weighted_satisfied
FROM steps
WHERE step = 100
