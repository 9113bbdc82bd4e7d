-- client_purchase_history: DuckDB statement body over the silver and gold expressions.
SELECT (row_number() OVER (ORDER BY date_achat DESC NULLS LAST, id_achat))::BIGINT AS rank,
       id_achat, date_achat, montant, produit
FROM silver_purchases WHERE id_client = (SELECT id_client FROM raw_achats WHERE id_client IS NOT NULL GROUP BY id_client ORDER BY count(*) DESC, id_client LIMIT 1)
