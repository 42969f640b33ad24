-- uses: office_chats_by_view
SELECT * EXCLUDE (source_view) FROM office_chats_by_view WHERE source_view = 'online'
