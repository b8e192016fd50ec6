-- The hearing types that the decision list labels, with their categories.
SELECT unnest(types) AS id_tipo_audiencia, categoria
FROM (VALUES ('Inicial', [3, 16, 22, 29]),
             ('UNA', [5, 19, 23, 31, 7, 9]),
             ('Instrução', [6, 12, 24, 27]),
             ('Instrução e Julgamento', [8])) AS categories(categoria, types)
