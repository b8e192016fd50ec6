SELECT id_orgao_julgador, date_trunc('month', dt_atualizacao)::DATE AS mes,
       count(*) AS qtd_movimentos, count(DISTINCT id_processo) AS qtd_processos_aprox
FROM tb_processo_evento JOIN tb_processo USING (id_processo)
WHERE dt_atualizacao IS NOT NULL AND id_orgao_julgador IS NOT NULL
GROUP BY CUBE (id_orgao_julgador, mes) HAVING count(*) > 0
