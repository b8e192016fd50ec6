SELECT dt_ano, count(*) AS qtd_regras
FROM tb_calendario_eventos
WHERE in_ativo = 'S' AND 'S' IN (in_suspende_prazo, in_suspende_audiencia)
  AND (id_orgao_julgador IS NULL OR coalesce(id_estado, 26) = 26)
GROUP BY ALL
