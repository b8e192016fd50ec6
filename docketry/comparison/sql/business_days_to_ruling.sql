WITH counts AS (
    SELECT categoria,
           if(dt_desfecho::DATE - dt_audiencia::DATE <= 60,
              len([d FOR d IN business_days IF d <= dt_desfecho::DATE]), NULL)::INT AS dias_uteis,
           count(*) AS qtd
    FROM {{hearing_windows}} JOIN {{first_ruling_after_hearing}} USING (id_processo_audiencia)
    GROUP BY 1, 2
), reached AS (
    SELECT c.*, sum(o.qtd) FILTER (o.dias_uteis <= c.dias_uteis) AS so_far, sum(o.qtd) AS total
    FROM counts c JOIN counts o USING (categoria) GROUP BY ALL
)
SELECT categoria, dias_uteis, qtd,
       (20000 * so_far + total) // nullif(2 * total, 0) / 100 AS pct_acumulado FROM reached
