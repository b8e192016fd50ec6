-- The dispatches whose type's name starts like that of a diligence document.
SELECT d.*, kind
FROM tb_processo_expediente d
JOIN tb_catalogo c ON c.catalogo = 'tipo_processo_documento'
  AND c.codigo = d.id_tipo_processo_documento
JOIN (VALUES ('Ofício'), ('Carta Precatória'), ('Mandado')) AS kinds(kind)
  ON starts_with(lower(c.descricao), lower(kind))
