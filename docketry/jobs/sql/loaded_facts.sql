-- What three loads leave, each taking only the hearings dated after all that went before.
WITH one AS MATERIALIZED (
    SELECT *, 1 AS nro_execucao FROM {{fact_rows 2024-10-04}}
), two AS MATERIALIZED (
    FROM one UNION ALL
    SELECT *, 2 FROM {{fact_rows 2025-02-14}} WHERE held_on > ALL (SELECT held_on FROM one)
)
FROM two UNION ALL
SELECT *, 3 FROM {{fact_rows}} WHERE held_on > ALL (SELECT held_on FROM two)
