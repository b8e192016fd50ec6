-- What three legacy loads publish, each taking only the hearings dated after all that went before.
WITH one AS MATERIALIZED (
    FROM {{legacy_labels 2024-10-04}}
), two AS MATERIALIZED (
    FROM one UNION ALL FROM {{legacy_labels 2025-02-14}} WHERE opens > ALL (SELECT opens FROM one)
)
FROM two UNION ALL FROM {{legacy_labels}} WHERE opens > ALL (SELECT opens FROM two)
