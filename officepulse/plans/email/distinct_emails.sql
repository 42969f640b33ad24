-- uses: linked_email_rows
SELECT DISTINCT * FROM linked_email_rows
