SELECT id_orgao_julgador, dia, count(*) AS qtd_regras FROM {{rule_days}} GROUP BY ALL
