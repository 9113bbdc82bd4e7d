-- reported_revenue: DuckDB statement body over the silver and gold expressions.
, known AS (
    SELECT strftime(p.date_achat, '%Y-%m') AS annee_mois, strftime(greatest(p.landed_at, c.landed_at), '%Y-%m') AS mois_connu,
           count(*) AS n, sum(p.montant::DECIMAL(38, 6)) AS total
    FROM kept_lines p JOIN client_lines c ON c.id_client = p.id_client AND c.copy_rank = 1
    WHERE p.date_achat IS NOT NULL GROUP BY ALL
)
SELECT annee_mois, mois_connu, n AS ventes_ajoutees, round_even(total::DOUBLE * 100, 0) / 100 AS revenu_ajoute,
       (sum(n) OVER so_far)::BIGINT AS ventes_connues, round_even((sum(total) OVER so_far)::DOUBLE * 100, 0) / 100 AS revenu_connu,
       round_even((sum(total) OVER so_far)::DOUBLE / (sum(total) OVER (PARTITION BY annee_mois))::DOUBLE * 100 * 100, 0) / 100 AS part_pct
FROM known
WINDOW so_far AS (PARTITION BY annee_mois ORDER BY mois_connu)
