-- clients_of_country: DuckDB statement body over the silver and gold expressions.
SELECT id_client, nom, email, pays, date_inscription, nb_achats, montant_total, montant_moyen, produit_favori, valeur_client FROM client_summary WHERE pays = 'France'
