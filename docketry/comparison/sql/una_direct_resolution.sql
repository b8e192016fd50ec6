SELECT CASE WHEN fl_homologacao_acordo THEN 'acordo' WHEN claimant_absent THEN 'arquivamento'
            WHEN fl_sentenca THEN 'sentenca' WHEN ruled THEN 'conclusao'
            ELSE 'nenhum' END AS desfecho,
       count(*) AS qtd, (20000 * count(*) + max(total)) // nullif(2 * max(total), 0) / 100
           AS pct_una
FROM (SELECT *, count(*) OVER () AS total FROM {{current_labels}} WHERE categoria = 'UNA')
WHERE regra_aplicada = 'R9'
GROUP BY 1
