-- uses: distinct_emails
SELECT
    member_number,
    quarter_start,
    (row_number() OVER (
        PARTITION BY member_number, quarter_start ORDER BY emails DESC, user_id
    ))::INTEGER AS user_rank,
    user_id,
    emails,
    emails / sum(emails) OVER (PARTITION BY member_number, quarter_start) AS share
FROM (
    SELECT member_number, date_trunc('quarter', closed_at)::DATE AS quarter_start, user_id,
        count(*) AS emails
    FROM distinct_emails
    WHERE task_status = 'completed' AND closed_at IS NOT NULL AND member_number <> '0'
    GROUP BY ALL
)
QUALIFY user_rank <= 3
