SELECT * FROM {{open_exams}} WHERE dt_prazo_legal_parte::DATE >= $as_of - 1
