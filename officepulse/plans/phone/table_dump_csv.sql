SELECT * FROM phone_daily
