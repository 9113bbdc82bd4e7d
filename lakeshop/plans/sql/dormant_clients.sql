-- dormant_clients: DuckDB statement body over the silver and gold expressions.
SELECT id_client, pays, floor(date_diff('microsecond', dernier_achat, TIMESTAMP '2025-01-01 00:00:00') / 86400e6)::BIGINT AS days_since_last, nb_achats, montant_total
FROM client_summary WHERE dernier_achat IS NOT NULL AND dernier_achat < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY
