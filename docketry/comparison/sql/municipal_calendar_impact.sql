WITH w AS MATERIALIZED (
    FROM {{hearing_windows}}
), otherwise AS (
    SELECT id_processo_audiencia, list(dia ORDER BY dia)[3] AS deadline
    FROM (SELECT *, dt_audiencia::DATE + n::INT AS dia FROM w, range(1, 61) AS offsets(n))
    ANTI JOIN (FROM {{rule_days}} WHERE NOT municipal) USING (id_orgao_julgador, dia)
    WHERE isodow(dia) <= 5
    GROUP BY ALL
)
SELECT id_orgao_julgador, count(*) AS qtd,
       count(*) FILTER (dt_limite_janela IS DISTINCT FROM deadline) AS qtd_alterados,
       coalesce(sum(dt_limite_janela - deadline), 0)::BIGINT AS dias_acrescidos,
       coalesce(max(dt_limite_janela - deadline), 0)::INT AS max_dias_acrescidos
FROM w LEFT JOIN otherwise USING (id_processo_audiencia)
GROUP BY ALL
