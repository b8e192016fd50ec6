SELECT id_processo_audiencia, categoria, id_tipo_audiencia_proxima, inc, sa, pe, md, enc, mj
FROM {{window_contents}}
