-- idle_clients: DuckDB statement body over the silver and gold expressions.
SELECT id_client, nom, pays, date_inscription, floor(date_diff('microsecond', date_inscription, TIMESTAMP '2025-01-01 00:00:00') / 86400e6)::BIGINT AS days_registered
FROM silver_clients c WHERE NOT EXISTS (SELECT 1 FROM silver_purchases p WHERE p.id_client = c.id_client)
