-- The run ids are left out, as they are new each time.
SELECT n::INT AS nro_execucao, 'SUCESSO' AS status,
       count(*) FILTER (f.nro_execucao = n) AS qtd_audiencias_processadas,
       count(*) FILTER (f.nro_execucao = n AND classificacao = 'Efetiva')
           AS qtd_classificadas_efetiva,
       count(*) FILTER (f.nro_execucao = n AND classificacao = 'Adiada')
           AS qtd_classificadas_adiada,
       coalesce(max(held_on) FILTER (f.nro_execucao < n), DATE '2000-01-01') AS watermark_entrada,
       max(held_on) AS watermark_saida,
       count(*) FILTER (f.nro_execucao < n) AS qtd_audiencias_antes,
       count(f.nro_execucao) AS qtd_audiencias_depois
FROM range(1, 5) AS loads(n) LEFT JOIN {{loaded_facts}} f ON f.nro_execucao <= n
GROUP BY n
