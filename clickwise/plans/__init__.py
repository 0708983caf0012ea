"""Jobs over the click tables: each takes a session and a folder of tables and returns a
DataFrame. SQL constants beside a job state the same result for DuckDB; the tests compare
the two."""
