SELECT id_processo_audiencia, CASE
    WHEN dt_inicio IS NULL OR dt_inicio::DATE <= DATE '2000-01-01' THEN 'inicio'
    WHEN dt_fim IS NULL THEN 'fim'
    WHEN NOT EXISTS (FROM tb_catalogo
        WHERE catalogo = 'tipo_audiencia' AND codigo = id_tipo_audiencia)
        THEN 'tipo'
    WHEN c.id_processo IS NULL THEN 'processo'
    WHEN cd_processo_status IS DISTINCT FROM 'D' THEN 'status_processo'
    WHEN room.id_sala_fisica IS NULL THEN 'sala'
    WHEN NOT EXISTS (FROM tb_orgao_julgador o WHERE o.id_orgao_julgador = room.id_orgao_julgador)
        THEN 'orgao'
    WHEN NOT EXISTS (FROM tb_usuario_login WHERE id_usuario = id_pessoa_realizador)
        THEN 'magistrado'
    WHEN NOT EXISTS (FROM tb_catalogo
        WHERE catalogo = 'classe_judicial' AND codigo = id_classe_judicial)
        THEN 'classe'
    WHEN NOT EXISTS (FROM tb_catalogo
                     WHERE catalogo = 'agrupamento_fase' AND codigo = id_agrupamento_fase
                       AND in_ativo = 'S')
        THEN 'fase'
    END AS motivo
FROM tb_processo_audiencia h
LEFT JOIN tb_processo c ON c.id_processo = h.id_processo_trf
LEFT JOIN tb_sala_fisica room ON room.id_sala_fisica = h.id_sala_fisica
WHERE cd_status_audiencia = 'F' AND id_processo_audiencia NOT IN (
    SELECT id_processo_audiencia FROM {{held_hearings}} WHERE dt_fim IS NOT NULL)
