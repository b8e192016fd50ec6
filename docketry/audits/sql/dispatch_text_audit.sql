WITH by_text AS (
    SELECT DISTINCT id_processo, dt_atualizacao::DATE AS dia, 1 AS in_text FROM tb_processo_evento
    WHERE id_evento = 60 AND regexp_matches(lower(ds_texto_final_externo),
      'ofício|carta precatória|mandado')
), by_type AS (
    SELECT DISTINCT id_processo_trf AS id_processo, dt_criacao_expediente::DATE AS dia, 1 AS typed
    FROM {{diligence_documents}}
)
SELECT date_trunc('month', dia)::DATE AS mes, count(in_text + typed) AS qtd_ambos,
       count(*) - count(typed) AS qtd_so_texto, count(*) - count(in_text) AS qtd_so_tipo
FROM (FROM by_text FULL JOIN by_type USING (id_processo, dia))
WHERE id_processo IS NOT NULL AND dia IS NOT NULL
GROUP BY ALL
