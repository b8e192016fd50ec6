WITH uses AS (
    SELECT 'tipo_audiencia' AS catalogo, id_tipo_audiencia AS codigo, id_processo_trf AS id,
           1 AS used
    FROM tb_processo_audiencia
    UNION ALL SELECT 'tipo_processo_documento', id_tipo_processo_documento, id_processo_trf, 1
    FROM tb_processo_expediente
    UNION ALL SELECT 'evento_processual', id_evento, id_processo, 1 FROM tb_processo_evento
), listed AS (
    SELECT *, 1 AS listed FROM tb_catalogo
    WHERE catalogo IN ('tipo_audiencia', 'tipo_processo_documento', 'evento_processual')
)
SELECT catalogo, codigo, listed IS NOT NULL AS fl_catalogado, descricao,
       count(used) AS qtd_usos, count(DISTINCT id) AS qtd_processos
FROM (FROM uses FULL JOIN listed USING (catalogo, codigo))
WHERE codigo IS NOT NULL
GROUP BY ALL
