WITH graded AS (
    SELECT id_execucao, 'duracao_min' AS tipo_metrica,
           sign(duracao_ms) * ((abs(duracao_ms) + 300) // 600) / 100 AS valor_numerico,
           duracao_ms > 3600000 AS red, duracao_ms > 3000000 AS yellow
    FROM trilha_execucao
    UNION ALL
    SELECT id_execucao, 'pct_efetiva', rate,
           100 * e NOT BETWEEN 80 * p AND 98 * p, 100 * e NOT BETWEEN 83 * p AND 97 * p
    FROM {{successive_runs}}
    UNION ALL
    SELECT id_execucao, 'queda_pct', 0 - change, 100 * gap < -5 * base, 100 * gap < -2 * base
    FROM {{successive_runs}}
)
SELECT id_execucao, tipo_metrica, valor_numerico,
       if(red, 'VERMELHO', if(yellow, 'AMARELO', 'VERDE')) AS nivel, yellow AS alerta
FROM graded WHERE valor_numerico IS NOT NULL
