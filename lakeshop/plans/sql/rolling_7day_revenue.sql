-- rolling_7day_revenue: DuckDB statement body over the silver and gold expressions.
, dated AS (SELECT date_achat::DATE AS jour, id_client, montant FROM silver_purchases WHERE date_achat IS NOT NULL),
per_day AS (SELECT jour, count(*) AS n, sum((montant)::DECIMAL(38, 6)) AS total FROM dated GROUP BY jour),
calendar AS (
    SELECT unnest(generate_series((SELECT min(jour) FROM dated)::TIMESTAMP, (SELECT max(jour) FROM dated)::TIMESTAMP,
                                  INTERVAL 1 DAY))::DATE AS jour
)
SELECT c.jour, coalesce(d.n, 0)::BIGINT AS nb_ventes, coalesce(round_even((d.total)::DOUBLE * 100, 0) / 100, 0.0) AS revenu_jour,
       coalesce(round_even(((SELECT sum(w.total) FROM per_day w WHERE w.jour BETWEEN c.jour - 6 AND c.jour))::DOUBLE * 100, 0) / 100, 0.0) AS revenu_7j,
       (SELECT count(DISTINCT x.id_client) FROM dated x WHERE x.jour BETWEEN c.jour - 6 AND c.jour)::BIGINT
           AS acheteurs_7j
FROM calendar c LEFT JOIN per_day d USING (jour)
