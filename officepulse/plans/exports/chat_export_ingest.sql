-- uses: exported_chats
SELECT * EXCLUDE (file_path, record_no) FROM exported_chats
