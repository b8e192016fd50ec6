-- Distinct exams with a pending report, a call to the expert and a principal document.
SELECT DISTINCT e.*, r.dt_prazo_legal_parte
FROM tb_processo_pericia e
JOIN tb_proc_parte_expediente r ON r.id_processo_parte_expediente = e.id_proc_parte_exp_ultimo
JOIN tb_processo_expediente d USING (id_processo_expediente)
JOIN {{expert_names}} n ON n.id_usuario = e.id_pessoa_perito
WHERE e.cd_status_pericia IN ('L', 'S', 'A', 'M') AND d.ds_origem_expediente = 'PERICIA'
