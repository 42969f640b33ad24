-- uses: exported_chats
SELECT * EXCLUDE (record_no) FROM exported_chats
