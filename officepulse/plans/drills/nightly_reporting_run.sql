-- uses: chat_export_ingest, email_sla_extract, joint_daily_record, office_reconciliation
SELECT 'chat_export_ingest' AS job_name, count(*) AS rows_written,
    min(start_utc)::DATE AS first_day, max(start_utc)::DATE AS last_day
FROM chat_export_ingest
UNION ALL
SELECT 'email_sla_extract', count(*), min(closed_date), max(closed_date)
FROM email_sla_extract
UNION ALL
SELECT 'joint_daily_record', count(*), min(answered_date), max(answered_date)
FROM joint_daily_record
UNION ALL
SELECT 'office_reconciliation', count(*), NULL, NULL
FROM office_reconciliation
