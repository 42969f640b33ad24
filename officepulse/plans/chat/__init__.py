"""Web chat reports, built on the daily per-office feed and the archive of individual chats."""
