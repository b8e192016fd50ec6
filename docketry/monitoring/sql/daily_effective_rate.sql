-- The mean is cut to ten places first, so that floating point cannot spoil an exact half.
SELECT fonte, make_timestamp(epoch_us(dt_execucao))::DATE AS dia, count(*) AS qtd_execucoes,
       round(avg(100 * qtd_classificadas_efetiva / nullif(qtd_audiencias_processadas,
           0))::DECIMAL(28, 10),
             2)::DOUBLE AS pct_efetiva_media
FROM trilha_execucao WHERE status = 'SUCESSO'
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY fonte ORDER BY dia DESC) <= 90
