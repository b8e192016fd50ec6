SELECT count(v1.status) FILTER (categoria = 'Inicial' AND v2.status = 'Adiada'
           AND qtd_subsequentes = 0)
           AS qtd_inicial_sem_subsequente,
       count(*) FILTER (categoria = 'Instrução' AND regra_aplicada = 'R9') AS qtd_instrucao_omissao,
       count(*) FILTER (v2.status = 'Efetiva' AND fl_sentenca_terminativa) AS qtd_terminativa,
       count(*) FILTER (v2.status = 'Efetiva' AND pe) AS qtd_pericia_ativa
FROM {{current_labels}} v2 LEFT JOIN {{legacy_labels}} v1 USING (id_processo_audiencia)
