-- The supply records after the winning correction of each has been applied.
WITH winners AS (
    SELECT * FROM supply_corrections
    QUALIFY row_number() OVER (PARTITION BY supply_id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT DISTINCT *, NULL::BIGINT AS correction_id FROM supply_records ANTI JOIN winners USING (supply_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (corrected_at, is_void) FROM winners WHERE NOT is_void
)
SELECT * FROM corrected
