-- orphan_purchases: DuckDB statement body over the silver and gold expressions.
SELECT id_achat, id_client, date_achat, montant, produit,
       year(date_achat)::int AS annee_achat, month(date_achat)::int AS mois_achat,
       day(date_achat)::int AS jour_achat, dayname(date_achat) AS jour_semaine, TIMESTAMP '2025-01-01 00:00:00' AS processed_at
FROM classified_lines WHERE reason = 'orphan'
