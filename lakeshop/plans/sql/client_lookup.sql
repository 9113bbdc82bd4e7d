-- client_lookup: DuckDB statement body over the silver and gold expressions.
SELECT id_client, nom, email, pays, date_inscription, nb_achats, montant_total, montant_moyen, produit_favori, valeur_client FROM client_summary WHERE id_client = (SELECT id_client FROM raw_achats WHERE id_client IS NOT NULL GROUP BY id_client ORDER BY count(*) DESC, id_client LIMIT 1)
