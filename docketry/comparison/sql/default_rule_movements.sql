SELECT categoria, id_evento, count(DISTINCT id_processo_audiencia) AS qtd_audiencias,
       (20000 * qtd_audiencias + max(total)) // nullif(2 * max(total), 0) / 100 AS pct
FROM (SELECT *, count(*) OVER (PARTITION BY categoria) AS total
      FROM {{current_labels}} WHERE regra_aplicada = 'R9')
JOIN tb_processo_evento USING (id_processo)
WHERE dt_atualizacao BETWEEN dt_inicio_janela AND dt_fim_janela AND id_evento IS NOT NULL
GROUP BY categoria, id_evento
