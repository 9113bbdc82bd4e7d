-- clients_sharing_email: DuckDB statement body over the silver and gold expressions.
SELECT email, count(*)::BIGINT AS clients, min(id_client) AS first_client, max(id_client) AS last_client,
       count(DISTINCT pays)::BIGINT AS countries
FROM silver_clients WHERE is_email_valid GROUP BY email HAVING count(*) >= 2
