-- uses: chat_office_measures
SELECT
    office_id, quarter_start, surveys, satisfied, rate AS satisfied_rate,
    CASE WHEN satisfied = 0 THEN 0 ELSE (centre - margin) / (1 + z * z / surveys) END
        AS lower_bound,
    CASE WHEN satisfied = surveys THEN 1 ELSE (centre + margin) / (1 + z * z / surveys) END
        AS upper_bound
FROM (
    SELECT *, 1.96::DOUBLE AS z, satisfied / surveys AS rate,
        rate + z * z / (2 * surveys) AS centre,
        z * sqrt(rate * (1 - rate) / surveys + z * z / (4 * surveys * surveys)) AS margin
    FROM (
        SELECT office_id, date_trunc('quarter', answered_date)::DATE AS quarter_start,
            sum(chat_surveys_answered)::BIGINT AS surveys,
            sum(chat_csat_total_satisfied)::BIGINT AS satisfied
        FROM chat_office_measures
        GROUP BY ALL
    )
    WHERE surveys > 0 AND satisfied BETWEEN 0 AND surveys
)
