-- purchase_sessions: DuckDB statement body over the silver and gold expressions.
, flagged AS (
    SELECT id_client, date_achat, montant,
           CASE WHEN lag(date_achat) OVER w IS NULL
                  OR date_diff('microsecond', lag(date_achat) OVER w, date_achat) >= 1800000000 THEN 1 ELSE 0 END
               AS starts
    FROM silver_purchases WHERE date_achat IS NOT NULL
    WINDOW w AS (PARTITION BY id_client ORDER BY date_achat)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY id_client ORDER BY date_achat, starts DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT id_client, min(date_achat) AS session_start, max(date_achat) AS session_end, count(*)::BIGINT AS nb_achats,
       round_even((sum((montant)::DECIMAL(38, 6)))::DOUBLE * 100, 0) / 100 AS montant_total
FROM numbered GROUP BY id_client, session
