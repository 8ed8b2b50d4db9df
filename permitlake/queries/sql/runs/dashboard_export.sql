-- The exported dataset under its Spanish names, with each person's alerts counted.
-- uses: export_stage, fraud_alerts
SELECT *, (SELECT count(*) FROM fraud_alerts WHERE subject_id = ID_ciudadano) AS alertas
FROM export_stage AS dataset(
    sk_ciudadano, ID_ciudadano, examen_medico, examen_psicologico, examen_coordinacion, total_examenes,
    examenes_aprobados, examenes_reprobados, ultimo_examen_fecha, crc_completo, clases_teoricas, clases_practicas,
    total_horas_cea, ultima_clase_fecha, cea_completo, estado_licencia_norm, licencia_activa,
    dias_desde_actualizacion, proceso_completo, inconsistencia_runt, nivel_riesgo)
