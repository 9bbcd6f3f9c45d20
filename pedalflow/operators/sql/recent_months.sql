SELECT * FROM a_recent
