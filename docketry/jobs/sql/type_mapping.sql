-- Category and variant of the hearing types 1 to 37, and of any other active type in the catalogue.
WITH types AS (
    SELECT unnest(range(1, 38))::INT AS id
    UNION SELECT codigo FROM tb_catalogo WHERE catalogo = 'tipo_audiencia' AND in_ativo = 'S'
)
SELECT id AS id_tipo_audiencia,
       coalesce(categoria, CASE WHEN id IN (10, 25) THEN 'Encerramento de Instrução'
                                WHEN id = 4 THEN 'Julgamento'
                                WHEN id BETWEEN 1 AND 37 THEN 'Fora do Escopo'
                                ELSE 'Não Mapeado' END) AS categoria_regra,
       CASE WHEN id IN (3, 4, 5, 6, 8, 10) THEN 'presencial'
            WHEN id IN (12, 16, 19) THEN 'sumaríssimo'
            WHEN id BETWEEN 22 AND 25 THEN 'videoconferência'
            WHEN id IN (27, 29, 31) THEN 'videoconf_sumaríssimo'
            WHEN id IN (7, 9) THEN 'RS' END AS variante
FROM types LEFT JOIN {{evaluated_types}} ON id_tipo_audiencia = id
