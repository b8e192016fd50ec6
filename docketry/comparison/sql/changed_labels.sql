-- The hearings that the two versions label differently, with the current rule's evidence.
SELECT v2.*, v1.status AS class_v1, v2.status AS class_v2
FROM {{current_labels}} v2 JOIN {{legacy_labels}} v1 USING (id_processo_audiencia)
WHERE v1.status != v2.status
