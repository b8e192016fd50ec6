SELECT fonte, versao_regra, dt_execucao AS data_metrica, rate AS pct_classificadas_efetiva,
       change AS pct_regressao_vs_anterior, status_alerta,
       qtd_audiencias_processadas AS qtd_registros_monitorados,
       if(change < -5, 'Investigar possível regressão',
          if(change < -2, 'Monitor próxima execução', 'Métrica estável')) AS observacoes
FROM {{successive_version_runs}} WHERE next_time IS DISTINCT FROM dt_execucao
