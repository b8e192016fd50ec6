SELECT count(*) AS qtd_audiencias, count(DISTINCT id_processo) AS qtd_processos,
       coalesce(array_to_string(list_sort(list(DISTINCT id_tipo_audiencia)), ','), '') AS tipos,
       min(dt_inicio) AS dt_primeira, max(dt_inicio) AS dt_ultima,
       count(*) - count(dt_inicio) AS nulos_inicio, count(*) - count(dt_fim) AS nulos_fim,
       count(*) - count(dt_marcacao) AS nulos_marcacao,
       count(*) - count(id_sala_fisica) AS nulos_sala,
       count(*) - count(id_pessoa_realizador) AS nulos_magistrado
FROM tb_processo_audiencia
JOIN {{evaluated_types}} USING (id_tipo_audiencia)
JOIN tb_processo ON id_processo = id_processo_trf
WHERE cd_status_audiencia = 'F' AND cd_processo_status = 'D'
