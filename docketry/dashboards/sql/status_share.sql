SELECT classificacao, qtd, (20000 * qtd + total) // nullif(2 * total, 0) / 100 AS pct
FROM (SELECT status AS classificacao, count(*) AS qtd, sum(count(*)) OVER () AS total
      FROM {{current_labels}} GROUP BY status)
