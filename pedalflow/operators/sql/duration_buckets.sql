SELECT * FROM a_buckets
