WITH refs AS (
    SELECT 'tb_processo_evento' AS tabela, id_processo AS id,
           id IN (SELECT id_processo FROM tb_processo) AS found FROM tb_processo_evento
    UNION ALL SELECT 'tb_processo_audiencia', id_processo_trf,
           id_processo_trf IN (SELECT id_processo FROM tb_processo) FROM tb_processo_audiencia
    UNION ALL SELECT 'tb_processo_expediente', id_processo_trf,
           id_processo_trf IN (SELECT id_processo FROM tb_processo) FROM tb_processo_expediente
    UNION ALL SELECT 'tb_processo_pericia', id_processo_trf,
           id_processo_trf IN (SELECT id_processo FROM tb_processo) FROM tb_processo_pericia
    UNION ALL SELECT 'tb_proc_parte_expediente', id_processo_expediente,
           id_processo_expediente IN (SELECT d.id_processo_expediente FROM tb_processo_expediente d)
           FROM tb_proc_parte_expediente
    UNION ALL SELECT 'last recipient', id_proc_parte_exp_ultimo,
           id_proc_parte_exp_ultimo IN (SELECT id_processo_parte_expediente
               FROM tb_proc_parte_expediente)
           FROM tb_processo_pericia
)
SELECT r.tabela, coluna, count(refs.tabela) AS qtd_linhas,
       count(refs.tabela) - count(id) AS qtd_nulos,
       count(id) FILTER (NOT found) AS qtd_orfas,
       count(DISTINCT id) FILTER (NOT found) AS qtd_chaves_ausentes
FROM (VALUES ('tb_processo_evento', 'id_processo'), ('tb_processo_audiencia', 'id_processo_trf'),
             ('tb_processo_expediente', 'id_processo_trf'),
             ('tb_processo_pericia', 'id_processo_trf'),
             ('tb_proc_parte_expediente', 'id_processo_expediente'),
             ('tb_processo_pericia', 'id_proc_parte_exp_ultimo')) AS r(tabela, coluna)
LEFT JOIN refs ON refs.tabela = if(coluna = 'id_proc_parte_exp_ultimo', 'last recipient', r.tabela)
GROUP BY ALL
