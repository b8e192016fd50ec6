SELECT id_processo_audiencia, nr_processo, id_processo, id_orgao_julgador, dt_audiencia,
       tipo_audiencia, modalidade, ds_classe_judicial, magistrado, status, fase,
       NULL::DATE AS dt_ult_mov, as_of::VARCHAR AS dta_ref
FROM {{legacy_labels}}
