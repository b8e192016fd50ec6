-- The wording of the reason is left out.
SELECT * EXCLUDE (flags, categoria, id_orgao_julgador, held_on) FROM {{fact_rows}}
