-- The name on each principal document of each person.
SELECT id_usuario, ds_login, document.ds_nome_pessoa
FROM (SELECT *, unnest(documentos) AS document FROM tb_usuario_login)
WHERE document.in_principal = 'S'
