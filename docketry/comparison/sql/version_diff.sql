SELECT id_processo_audiencia, id_tipo_audiencia, dt_audiencia, v1.status AS class_v1,
       v2.status AS class_v2,
       if(class_v1 IS NULL OR class_v2 IS NULL,
          if(class_v1 IS NULL, 'Novo em v2', 'Removido em v2'),
          if(class_v1 = class_v2, 'Igual', 'Mudou')) AS tipo_delta
FROM {{legacy_labels}} v1
FULL JOIN {{current_labels}} v2 USING (id_processo_audiencia, id_tipo_audiencia, dt_audiencia)
