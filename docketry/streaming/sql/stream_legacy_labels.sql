-- The legacy labels once all movements have arrived.
SELECT id_processo_audiencia, status, dt_primeiro_desfecho FROM {{legacy_labels}}
