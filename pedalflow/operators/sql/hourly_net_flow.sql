SELECT * FROM a_flow
