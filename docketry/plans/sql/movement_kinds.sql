-- Every movement with its kind of ruling, if it is one, and whether it is a legacy outcome.
SELECT m.*,
       CASE WHEN id_evento = 51
           AND contains(lower(ds_texto_final_externo), 'sentença') THEN 'conclusao'
            WHEN id_evento = 466 THEN 'acordo'
            WHEN id_evento IN (385, 219, 220, 221, 442, 444, 446, 448, 450, 452, 455, 471, 11795,
                50103)
                THEN 'merito'
            WHEN id_evento IN (218, 454, 457, 458, 459, 460, 461, 462, 463, 464, 465, 472, 473)
                THEN 'terminativa'
       END AS tp_desfecho,
       coalesce(id_evento IN (941, 371), false) AS incompetence,
       coalesce(c.codigo IS NOT NULL AND (
           incompetence
           OR starts_with(lower(c.descricao), 'magistrado|julgamento')
           OR lower(ds_texto_final_externo) LIKE 'conclusos%sentença%'), false) AS legacy_outcome
FROM tb_processo_evento m
LEFT JOIN tb_catalogo c ON c.catalogo = 'evento' AND c.codigo = m.id_evento
