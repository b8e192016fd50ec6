-- Every date that each calendar rule blocks for each court, over the years that have hearings.
WITH years AS (
    SELECT unnest(generate_series(min(year(dt_inicio)), max(year(dt_inicio)) + 1)) AS y
    FROM tb_processo_audiencia
), ranges AS (
    SELECT r.*, y,
           try_cast(coalesce(dt_ano, y) || '-' || dt_mes || '-' || dt_dia AS DATE) AS first_day,
           try_cast(if(dt_ano IS NULL, y, coalesce(dt_ano_final, dt_ano))
                    || '-' || coalesce(dt_mes_final, dt_mes)
                    || '-' || coalesce(dt_dia_final, dt_dia) AS DATE) AS last_day
    FROM tb_calendario_eventos r, years
    WHERE in_ativo IN ('S', 'true') AND coalesce(id_estado, 26) = 26
      AND (in_suspende_prazo IN ('S', 'true') OR in_suspende_audiencia = 'S')
), days AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS dia FROM ranges
)
SELECT court.id_orgao_julgador, d.dia, d.id_municipio IS NOT NULL AS municipal
FROM days d, tb_orgao_julgador court
WHERE year(d.dia) = d.y
  AND coalesce(d.id_orgao_julgador, court.id_orgao_julgador) = court.id_orgao_julgador
  AND coalesce(d.id_municipio, court.id_municipio) IS NOT DISTINCT FROM court.id_municipio
