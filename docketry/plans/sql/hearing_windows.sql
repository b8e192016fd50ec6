-- Evaluated hearings with their business days ahead, deadline and window.
WITH due AS (
    SELECT * FROM {{held_hearings}} JOIN {{evaluated_types}} USING (id_tipo_audiencia)
    WHERE dt_fim::DATE <= $as_of - 4
), ahead AS (
    SELECT DISTINCT id_orgao_julgador, dt_audiencia::DATE AS held_on, held_on + n::INT AS dia
    FROM due, range(1, 61) AS offsets(n)
), open_days AS (
    SELECT id_orgao_julgador, held_on, list(dia ORDER BY dia) AS business_days
    FROM ahead ANTI JOIN {{rule_days}} USING (id_orgao_julgador, dia)
    WHERE isodow(dia) <= 5
    GROUP BY ALL
)
SELECT due.*, coalesce(o.business_days, []) AS business_days,
       o.business_days[3] AS dt_limite_janela,
       coalesce(dt_limite_janela < $as_of, false) AS janela_fechada,
       dt_audiencia::DATE::TIMESTAMP AS dt_inicio_janela,
       dt_limite_janela + TIME '23:59:59' AS dt_fim_janela
FROM due LEFT JOIN open_days o
  ON o.id_orgao_julgador = due.id_orgao_julgador AND o.held_on = due.dt_audiencia::DATE
