WITH facts AS MATERIALIZED (
    FROM {{loaded_facts}}
), due AS (
    SELECT 1 AS n, * FROM {{hearing_windows 2024-10-04}}
    UNION ALL SELECT 2, * FROM {{hearing_windows 2025-02-14}}
    UNION ALL SELECT unnest([3, 4]), * FROM {{hearing_windows}}
), seen AS (
    SELECT n, due.id_orgao_julgador AS court, dt_limite_janela, facts.regra_aplicada
    FROM due
    LEFT JOIN facts ON facts.id_processo_audiencia = due.id_processo_audiencia AND nro_execucao = n
    WHERE dt_audiencia::DATE > (
        SELECT coalesce(max(held_on), DATE '2000-01-01') FROM facts f WHERE f.nro_execucao < n)
)
SELECT n::INT AS nro_execucao, count(court) AS linhas_lidas,
       count(regra_aplicada) AS linhas_gravadas,
       count(dt_limite_janela) - linhas_gravadas AS linhas_retidas_janela_aberta,
       linhas_lidas - count(dt_limite_janela) AS qtd_sem_limite,
       count(*) FILTER (regra_aplicada = 'R9') AS qtd_regra_omissao,
       count(DISTINCT court) - count(DISTINCT court) FILTER (regra_aplicada IS NOT NULL)
           AS qtd_orgaos_retidos,
       qtd_sem_limite > 0 OR 4 * qtd_regra_omissao > linhas_gravadas AS fl_alerta
FROM range(1, 5) AS loads(n) LEFT JOIN seen USING (n)
GROUP BY n
