-- list_clients: DuckDB statement body over the silver and gold expressions.
, ranked AS (
    SELECT *, row_number() OVER (ORDER BY montant_total DESC NULLS LAST, id_client) AS rank FROM client_summary
)
SELECT rank::BIGINT AS rank, id_client, nom, email, pays, date_inscription, nb_achats, montant_total, montant_moyen, produit_favori, valeur_client,
       (SELECT count(*) FROM client_summary)::BIGINT AS total, 1::INTEGER AS page, 20::INTEGER AS page_size
FROM ranked WHERE rank <= 20
