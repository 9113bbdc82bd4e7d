-- client_stream_upsert: DuckDB statement body over the silver and gold expressions.
SELECT * FROM silver_clients
