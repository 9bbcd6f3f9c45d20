SELECT * FROM a_gap WHERE year = (SELECT max(year) FROM a_gap) - 1
