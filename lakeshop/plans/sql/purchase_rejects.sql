-- purchase_rejects: DuckDB statement body over the silver and gold expressions.
SELECT id_achat, id_client, raw_date_achat AS date_achat, raw_montant AS montant, raw_produit AS produit,
       source_file, source_line, landed_at, reason
FROM classified_lines WHERE reason IS NOT NULL
