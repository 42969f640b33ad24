-- uses: latest_cleaned_chats
SELECT *, (chats / sum(chats) OVER (PARTITION BY district))
    / (sum(chats) OVER (PARTITION BY skill) / sum(chats) OVER ()) AS lift
FROM (
    SELECT
        CASE WHEN regexp_full_match(postcode, '[A-Za-z]{1,2}[0-9][A-Za-z0-9]? [0-9][A-Za-z]{2}')
            THEN split_part(postcode, ' ', 1) END AS district,
        skill,
        count(*) AS chats,
        count(DISTINCT visitor_id) AS visitors
    FROM latest_cleaned_chats
    GROUP BY ALL
)
