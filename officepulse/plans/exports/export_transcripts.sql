-- uses: export_records
SELECT start_utc, cell['Visitor ID'] AS visitor_id, cell['Skill'] AS skill,
    cell['Engagement ID'] AS engagement_id, cell['Chat Start URL'] AS chat_start_url,
    cell['Transcript'] AS transcript
FROM export_records
WHERE reason IS NULL
