WITH failures AS (
    SELECT fonte,
           (SELECT min(epoch_us(r.dt_execucao)) FROM trilha_execucao r
            WHERE r.fonte = f.fonte AND r.id_execucao_reprocessada = f.id_execucao
              AND r.status = 'SUCESSO' AND r.dt_execucao >= f.dt_execucao) - epoch_us(dt_execucao)
                  AS micros
    FROM trilha_execucao f WHERE status LIKE 'FALHA%'
)
SELECT fonte, count(*) AS qtd_falhas, count(micros) AS qtd_recuperadas,
       avg(micros) / 1e6 AS media_segundos, max(micros) / 1e6 AS maximo_segundos
FROM failures GROUP BY fonte
