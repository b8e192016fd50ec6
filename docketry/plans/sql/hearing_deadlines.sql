SELECT id_processo_audiencia, categoria, dt_limite_janela, janela_fechada,
       dt_inicio_janela, dt_fim_janela
FROM {{hearing_windows}}
