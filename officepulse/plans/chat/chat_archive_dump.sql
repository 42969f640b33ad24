SELECT * FROM chat_records
