-- Every ward with its type as a code and as indicators.
SELECT * REPLACE (has_slum_pocket::INT AS has_slum_pocket),
    list_position(['Residential', 'Commercial', 'Industrial', 'Mixed', 'Slum/Informal'], ward_type) - 1
        AS ward_type_encoded,
    if(ward_type = 'Commercial', 1, 0) AS wt_commercial,
    if(ward_type = 'Industrial', 1, 0) AS wt_industrial,
    if(ward_type = 'Mixed', 1, 0) AS wt_mixed,
    if(ward_type = 'Residential', 1, 0) AS wt_residential,
    if(ward_type = 'Slum/Informal', 1, 0) AS wt_slum_informal
FROM wards
