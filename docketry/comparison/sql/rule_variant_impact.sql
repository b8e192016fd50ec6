WITH labels AS (
    SELECT variante, status,
           max(status) FILTER (variante = 'vigente') OVER (PARTITION BY id_processo_audiencia)
               AS today
    FROM {{variant_labels}}
)
SELECT variante, count(*) FILTER (status = 'Efetiva') AS qtd_efetiva,
       count(*) FILTER (status = 'Efetiva' AND today = 'Adiada') AS qtd_para_efetiva,
       count(*) FILTER (status = 'Adiada' AND today = 'Efetiva') AS qtd_para_adiada
FROM (VALUES ('una_direta'), ('pericia_marcada'), ('sem_canceladas'), ('so_merito'),
             ('inicial_restrita')) AS variants(variante)
LEFT JOIN labels USING (variante)
GROUP BY ALL
