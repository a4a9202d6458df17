-- Every pipe record with a condition code and material indicators.
SELECT * REPLACE (has_scada_monitoring::INT AS has_scada_monitoring),
    list_position(['Poor', 'Fair', 'Good'], pipeline_condition) - 1 AS pipeline_condition_encoded,
    if(pipeline_material = 'AC', 1, 0) AS mat_ac,
    if(pipeline_material = 'CI', 1, 0) AS mat_ci,
    if(pipeline_material = 'DI', 1, 0) AS mat_di,
    if(pipeline_material = 'GI', 1, 0) AS mat_gi,
    if(pipeline_material = 'HDPE', 1, 0) AS mat_hdpe,
    if(pipeline_material = 'MS', 1, 0) AS mat_ms,
    if(pipeline_material = 'PVC', 1, 0) AS mat_pvc
FROM infrastructure
