-- client_identity_clusters: DuckDB statement body over the silver and gold expressions.
SELECT id_client, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_size
FROM (
    WITH RECURSIVE links AS (
        SELECT a.id_client AS u, b.id_client AS v
        FROM silver_clients a JOIN silver_clients b ON a.email = b.email
        WHERE a.is_email_valid AND b.is_email_valid AND a.id_client <> b.id_client
        UNION
        SELECT a.id_client, b.id_client
        FROM silver_clients a JOIN silver_clients b
          ON a.nom = b.nom AND a.date_inscription = b.date_inscription
        WHERE a.id_client <> b.id_client
    ), reach(id, origin) AS (
        SELECT id_client, id_client FROM silver_clients
        UNION
        SELECT l.v, r.origin FROM reach r JOIN links l ON l.u = r.id
    )
    SELECT id AS id_client, min(origin) AS cluster_id FROM reach GROUP BY id
) clusters
