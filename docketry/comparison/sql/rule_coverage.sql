WITH counts AS (
    SELECT w.categoria,
           coalesce(l.regra_aplicada, if(w.dt_limite_janela IS NULL, 'SEM_LIMITE', 'JANELA_ABERTA'))
               AS regra,
           count(*) AS qtd, sum(count(*)) OVER (PARTITION BY w.categoria) AS total
    FROM {{hearing_windows}} w LEFT JOIN {{current_labels}} l USING (id_processo_audiencia)
    GROUP BY 1, 2
)
SELECT categoria, regra, qtd, (20000 * qtd + total) // nullif(2 * total, 0) / 100 AS pct FROM counts
