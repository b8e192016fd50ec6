SELECT id_processo_audiencia, qtd_oficio, qtd_carta, qtd_mandado, qtd_pericia
FROM {{window_contents}}
