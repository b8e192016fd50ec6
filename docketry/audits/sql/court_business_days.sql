WITH held AS (
    SELECT id_orgao_julgador, dt_inicio::DATE AS dia, count(*) AS hearings
    FROM tb_processo_audiencia JOIN tb_sala_fisica USING (id_sala_fisica)
    JOIN tb_orgao_julgador USING (id_orgao_julgador)
    WHERE cd_status_audiencia = 'F' AND dt_inicio::DATE > DATE '2000-01-01'
    GROUP BY ALL
), days AS (
    SELECT *, unnest(generate_series(mes, last_day(mes), INTERVAL 1 DAY))::DATE AS dia
    FROM (SELECT DISTINCT id_orgao_julgador, date_trunc('month', dia)::DATE AS mes FROM held)
), marked AS (
    SELECT *, isodow(dia) <= 5 AND qtd_regras IS NULL AS is_open
    FROM days LEFT JOIN {{court_blocked_days}} USING (id_orgao_julgador, dia)
    LEFT JOIN held USING (id_orgao_julgador, dia)
)
SELECT id_orgao_julgador, mes, (count(*) FILTER (is_open))::INT AS dias_uteis,
       coalesce(sum(hearings) FILTER (is_open), 0)::BIGINT AS qtd_em_dia_util,
       coalesce(sum(hearings) FILTER (NOT is_open), 0)::BIGINT AS qtd_em_dia_fechado
FROM marked GROUP BY ALL
