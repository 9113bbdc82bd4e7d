-- Gold tables over the silver_clients and silver_purchases expressions, as DuckDB
-- common table expressions (to follow the silver ones). Sums are exact decimal sums;
-- figures are rounded to cents half to even from unrounded values.
per_client AS (
    SELECT id_client, count(*) AS n, sum(montant::DECIMAL(38, 6)) AS total,
           min(montant) AS mn, max(montant) AS mx, min(date_achat) AS first_at, max(date_achat) AS last_at
    FROM silver_purchases GROUP BY id_client
),
favourite AS (
    SELECT id_client, produit FROM (
        SELECT id_client, produit,
               row_number() OVER (PARTITION BY id_client ORDER BY count(*) DESC, produit) AS rn
        FROM silver_purchases WHERE produit IS NOT NULL GROUP BY id_client, produit
    ) WHERE rn = 1
),
client_summary AS (
    SELECT c.id_client, c.nom, c.email, c.date_inscription, c.pays, c.is_email_valid, c.processed_at,
           coalesce(p.n, 0)::BIGINT AS nb_achats,
           round_even(coalesce(p.total, 0)::DOUBLE * 100, 0) / 100 AS montant_total,
           coalesce(round_even(p.total::DOUBLE / p.n * 100, 0) / 100, 0.0) AS montant_moyen,
           p.mn AS montant_min, p.mx AS montant_max, p.first_at AS premier_achat, p.last_at AS dernier_achat,
           f.produit AS produit_favori,
           floor(date_diff('microsecond', c.date_inscription, TIMESTAMP '2025-01-01 00:00:00') / 86400e6)::BIGINT
               AS jours_depuis_inscription,
           round_even(coalesce(p.total, 0)::DOUBLE
                      / CASE WHEN floor(date_diff('microsecond', c.date_inscription,
                                                  TIMESTAMP '2025-01-01 00:00:00') / 86400e6) = 0 THEN 1
                             ELSE floor(date_diff('microsecond', c.date_inscription,
                                                  TIMESTAMP '2025-01-01 00:00:00') / 86400e6) END
                      * 365 * 100, 0) / 100 AS valeur_client
    FROM silver_clients c
    LEFT JOIN per_client p USING (id_client)
    LEFT JOIN favourite f USING (id_client)
),
per_product AS (
    SELECT produit, count(*) AS n, sum(montant::DECIMAL(38, 6)) AS total, min(montant) AS mn, max(montant) AS mx,
           count(DISTINCT id_client) AS buyers, min(date_achat) AS first_at, max(date_achat) AS last_at
    FROM silver_purchases WHERE produit IS NOT NULL GROUP BY produit
),
product_analytics AS (
    SELECT produit, n::BIGINT AS nb_ventes,
           round_even(total::DOUBLE * 100, 0) / 100 AS revenu_total,
           round_even(total::DOUBLE / n * 100, 0) / 100 AS prix_moyen,
           mn AS prix_min, mx AS prix_max, buyers::BIGINT AS nb_clients_uniques,
           first_at AS premiere_vente, last_at AS derniere_vente,
           round_even(total::DOUBLE / (SELECT sum(total) FROM per_product)::DOUBLE * 100 * 100, 0) / 100
               AS part_marche_pct,
           TIMESTAMP '2025-01-01 00:00:00' AS processed_at
    FROM per_product
),
month_product AS (
    SELECT strftime(date_achat, '%Y-%m') AS annee_mois, produit, sum(montant::DECIMAL(38, 6)) AS total
    FROM silver_purchases WHERE date_achat IS NOT NULL AND produit IS NOT NULL GROUP BY ALL
),
month_top AS (
    SELECT annee_mois, produit AS top_produit, total AS top_total FROM (
        SELECT *, row_number() OVER (PARTITION BY annee_mois ORDER BY total DESC, produit) AS rn FROM month_product
    ) WHERE rn = 1
),
monthly_sales AS (
    SELECT m.annee_mois, m.n::BIGINT AS nb_ventes,
           round_even(m.total::DOUBLE * 100, 0) / 100 AS revenu_total,
           round_even(m.total::DOUBLE / m.n * 100, 0) / 100 AS panier_moyen,
           m.buyers::BIGINT AS nb_clients_uniques, t.top_produit,
           TIMESTAMP '2025-01-01 00:00:00' AS processed_at
    FROM (SELECT strftime(date_achat, '%Y-%m') AS annee_mois, count(*) AS n,
                 sum(montant::DECIMAL(38, 6)) AS total, count(DISTINCT id_client) AS buyers
          FROM silver_purchases WHERE date_achat IS NOT NULL GROUP BY 1) m
    LEFT JOIN month_top t USING (annee_mois)
),
per_country AS (
    SELECT c.pays, sum(coalesce(p.n, 0)) AS n, sum(p.total) AS total,
           count(p.n) AS active, count(*) AS clients
    FROM silver_clients c LEFT JOIN per_client p USING (id_client)
    WHERE c.pays IS NOT NULL GROUP BY c.pays
),
country_analytics AS (
    SELECT pays, n::BIGINT AS nb_achats,
           round_even(coalesce(total, 0)::DOUBLE * 100, 0) / 100 AS revenu_total,
           CASE WHEN n > 0 THEN round_even(total::DOUBLE / n * 100, 0) / 100 END AS panier_moyen,
           active::BIGINT AS nb_clients_actifs, clients::BIGINT AS nb_clients_total,
           round_even(coalesce(total, 0)::DOUBLE / CASE WHEN active = 0 THEN 1 ELSE active END * 100, 0) / 100
               AS revenu_par_client,
           round_even(active::DOUBLE / clients * 100 * 100, 0) / 100 AS taux_conversion_pct,
           TIMESTAMP '2025-01-01 00:00:00' AS processed_at
    FROM per_country
)
