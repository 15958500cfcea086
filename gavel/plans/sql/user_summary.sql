SELECT * FROM user_summary
