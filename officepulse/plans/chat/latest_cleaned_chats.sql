-- uses: latest_chats, chat_answer_cleanup
SELECT * FROM latest_chats JOIN chat_answer_cleanup USING (pk_id, engagement_id)
