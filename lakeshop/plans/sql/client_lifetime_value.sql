-- client_lifetime_value: DuckDB statement body over the silver and gold expressions.
, known AS (
  SELECT c.id_client, c.nb_achats, c.montant_total, t.total,
    greatest(1, floor(date_diff('microsecond', least(c.date_inscription, c.premier_achat), TIMESTAMP '2025-01-01 00:00:00') / 86400e6)) AS days,
    c.date_inscription IS NULL AND c.premier_achat IS NULL AS undated
  FROM client_summary c LEFT JOIN (
    SELECT id_client, sum(montant::DECIMAL(38,6))::DOUBLE AS total FROM silver_purchases GROUP BY id_client) t USING (id_client)
)
SELECT id_client, nb_achats, montant_total,
  CASE WHEN nb_achats = 0 THEN 0.0 WHEN NOT undated THEN nb_achats / days * 365 END AS achats_par_an,
  CASE WHEN nb_achats = 0 THEN 0.0 WHEN NOT undated THEN total / days * 365 END AS depense_attendue
FROM known
