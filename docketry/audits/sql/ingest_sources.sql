WITH filled AS (
    SELECT 'tb_processo' AS tabela, count(*) AS n, count(COLUMNS(*)) FROM tb_processo
    UNION ALL BY NAME
    SELECT 'tb_processo_audiencia' AS tabela, count(*) AS n, count(COLUMNS(*))
    FROM tb_processo_audiencia
    UNION ALL BY NAME
    SELECT 'tb_processo_evento' AS tabela, count(*) AS n, count(COLUMNS(*)) FROM tb_processo_evento
    UNION ALL BY NAME
    SELECT 'tb_processo_expediente' AS tabela, count(*) AS n, count(COLUMNS(*))
    FROM tb_processo_expediente
    UNION ALL BY NAME
    SELECT 'tb_proc_parte_expediente' AS tabela, count(*) AS n, count(COLUMNS(*))
    FROM tb_proc_parte_expediente
    UNION ALL BY NAME
    SELECT 'tb_processo_pericia' AS tabela, count(*) AS n, count(COLUMNS(*))
    FROM tb_processo_pericia
    UNION ALL BY NAME
    SELECT 'tb_sala_fisica' AS tabela, count(*) AS n, count(COLUMNS(*)) FROM tb_sala_fisica
    UNION ALL BY NAME
    SELECT 'tb_orgao_julgador' AS tabela, count(*) AS n, count(COLUMNS(*)) FROM tb_orgao_julgador
    UNION ALL BY NAME
    SELECT 'tb_usuario_login' AS tabela, count(*) AS n, count(COLUMNS(*)) FROM tb_usuario_login
    UNION ALL BY NAME
    SELECT 'tb_calendario_eventos' AS tabela, count(*) AS n, count(COLUMNS(*))
    FROM tb_calendario_eventos
    UNION ALL BY NAME
    SELECT 'tb_catalogo' AS tabela, count(*) AS n, count(COLUMNS(*)) FROM tb_catalogo
)
SELECT tabela, coluna, n AS qtd_linhas, n - present AS qtd_nulos
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (tabela, n)) INTO NAME coluna VALUE present)
