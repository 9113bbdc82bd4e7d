-- idle_countries: DuckDB statement body over the silver and gold expressions.
SELECT pays, nb_clients_total FROM country_analytics WHERE nb_clients_actifs = 0
