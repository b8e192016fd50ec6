WITH counts AS (
    SELECT 'v1' AS versao, count(*) AS total, count(*) FILTER (status = 'Efetiva') AS efetivas
    FROM {{legacy_labels}}
    UNION ALL SELECT 'v2', count(*), count(*) FILTER (status = 'Efetiva') FROM {{current_labels}}
)
SELECT *, total - efetivas AS adiadas,
       (20000 * efetivas + total) // nullif(2 * total, 0) / 100 AS pct_efetiva FROM counts
