SELECT * FROM a_totals
