-- purchases_before_registration: DuckDB statement body over the silver and gold expressions.
SELECT p.id_achat, p.id_client, p.date_achat, c.date_inscription,
       floor(date_diff('microsecond', p.date_achat, c.date_inscription) / 86400e6)::BIGINT AS days_early
FROM silver_purchases p JOIN silver_clients c USING (id_client)
WHERE p.date_achat IS NOT NULL AND c.date_inscription IS NOT NULL AND p.date_achat < c.date_inscription
