SELECT id_processo_audiencia, old.hash_condicoes_sinal AS hash_antes,
       new.hash_condicoes_sinal AS hash_depois,
       old.classificacao AS classificacao_antes, new.classificacao AS classificacao_depois
FROM {{fact_rows 2024-10-04}} old JOIN {{fact_rows}} new USING (id_processo_audiencia)
WHERE old.flags != new.flags
