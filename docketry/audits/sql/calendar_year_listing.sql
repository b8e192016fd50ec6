SELECT id_calendario_eventos,
       row_number() OVER (ORDER BY dt_mes NULLS LAST, dt_dia NULLS LAST, id_calendario_eventos)::INT
           AS posicao,
       dt_mes, dt_dia, in_suspende_prazo, in_suspende_audiencia, id_orgao_julgador, id_estado,
       id_municipio
FROM tb_calendario_eventos
WHERE in_ativo = 'S' AND dt_ano = year($as_of)
QUALIFY posicao <= 100
