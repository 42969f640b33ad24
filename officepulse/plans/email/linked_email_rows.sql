-- uses: linked_task_rows
SELECT * EXCLUDE (title) FROM linked_task_rows WHERE title = 'National - Email task list'
