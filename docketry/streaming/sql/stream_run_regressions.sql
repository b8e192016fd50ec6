-- The alerts once all runs have arrived.
SELECT fonte, versao_regra, count(*) OVER (PARTITION BY fonte, versao_regra) AS qtd_execucoes,
       id_execucao, rate AS pct_classificadas_efetiva, change AS pct_regressao_vs_anterior,
       status_alerta
FROM {{successive_version_runs}}
QUALIFY next_time IS NULL
