SELECT * FROM a_util
