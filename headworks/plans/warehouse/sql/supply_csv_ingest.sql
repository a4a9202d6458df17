-- The status of every uploaded line, with the typed values of the valid ones.
WITH split AS (
    SELECT line_id, line_text, string_split(line_text, ',') AS f FROM supply_csv_lines
),
judged AS (
    SELECT line_id,
        CASE
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN f[1] = 'supply_id' THEN 'header'
            WHEN len(f) <> 13 THEN 'bad_field_count'
            WHEN '' IN (f[1], f[3], f[4], f[5]) THEN 'missing_key'
            WHEN NOT regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(f[5] AS DATE) IS NULL
                OR NOT regexp_full_match(f[13], '([Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee])?')
                OR len([x FOR x IN f[6:11] IF x <> '' AND NOT (
                    regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    AND coalesce(isfinite(try_cast(x AS DOUBLE)), false))]) > 0
                THEN 'bad_value'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN [nullif(x, '') FOR x IN f] END AS v
    FROM split
)
SELECT line_id, status, v[1] AS supply_id, v[2] AS demand_id, v[3] AS ward_id, v[4] AS city_id,
    v[5]::DATE AS date, v[6]::DOUBLE AS actual_supply_mld, v[7]::DOUBLE AS demand_mld,
    v[8]::DOUBLE AS supply_deficit_mld, v[9]::DOUBLE AS supply_efficiency_pct, v[10]::DOUBLE AS hours_of_supply,
    v[11]::DOUBLE AS nrw_pct, v[12] AS source_id, v[13]::BOOLEAN AS is_tanker_supplement
FROM judged
