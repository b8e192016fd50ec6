SELECT id_processo_audiencia, fl_conclusao_sentenca, fl_homologacao_acordo, fl_sentenca,
       fl_sentenca_terminativa, fl_incompetencia, fl_encerramento_instrucao, fl_julgamento_designado
FROM {{window_contents}}
