SELECT id_orgao_julgador, id_especialidade,
       CASE WHEN delay > 90 THEN 'mais_de_90' WHEN delay > 30 THEN 'ate_90'
            WHEN delay > 0 THEN 'ate_30' WHEN delay <= 0 THEN 'no_prazo'
            ELSE 'sem_prazo' END AS faixa,
       count(*) AS qtd_pericias, count(DISTINCT id_pessoa_perito) AS qtd_peritos,
       max(delay)::INT AS max_atraso
FROM (SELECT *, $as_of - 1 - dt_prazo_legal_parte::DATE AS delay FROM {{open_exams}}) e
JOIN tb_processo c ON c.id_processo = e.id_processo_trf
GROUP BY ALL
