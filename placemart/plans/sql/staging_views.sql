WITH
stg_sales AS (
    SELECT
        transaction_id,
        CAST(price AS INTEGER) AS price,
        CAST(transfer_date AS DATE) AS transfer_date,
        CAST(year(CAST(transfer_date AS DATE)) AS INTEGER) AS transfer_year,
        CAST(month(CAST(transfer_date AS DATE)) AS INTEGER) AS transfer_month,
        regexp_replace(upper(regexp_replace(postcode, '^\p{Zs}+|\p{Zs}+$', '', 'g')),
                       '^([^\t\n\f\r ]*)[\t\n\f\r ]+', '\1 ') AS postcode,
        upper(regexp_replace(property_type, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS property_type,
        upper(regexp_replace(old_new, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS old_new,
        upper(regexp_replace(duration, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS duration,
        upper(regexp_replace(paon, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS paon,
        nullif(upper(regexp_replace(saon, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS saon,
        upper(regexp_replace(street, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS street,
        upper(regexp_replace(town_city, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS town_city,
        upper(regexp_replace(district, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS district,
        upper(regexp_replace(county, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS county,
        upper(regexp_replace(sale_category, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS sale_category,
        record_status
    FROM price_paid
    WHERE sale_category = 'A' AND record_status <> 'D'
),
stg_sales_keyed AS (
    SELECT * EXCLUDE (record_status),
        regexp_replace(regexp_replace(upper(concat_ws(' ', saon, paon, street)), '[^A-Z0-9 ]', ' ', 'g'),
                       ' {2,}', ' ', 'g') AS addr_key,
        record_status
    FROM stg_sales
),
certs_typed AS (
    SELECT
        LMK_KEY AS lmk_key,
        upper(regexp_replace(ADDRESS1, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS address1,
        upper(regexp_replace(ADDRESS2, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS address2,
        upper(regexp_replace(ADDRESS3, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS address3,
        regexp_replace(upper(regexp_replace(POSTCODE, '^\p{Zs}+|\p{Zs}+$', '', 'g')),
                       '^([^\t\n\f\r ]*)[\t\n\f\r ]+', '\1 ') AS postcode,
        CAST(UPRN AS BIGINT) AS uprn,
        upper(regexp_replace(POSTTOWN, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS posttown,
        CASE WHEN regexp_full_match(INSPECTION_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(INSPECTION_DATE AS DATE) END AS inspection_date,
        CASE WHEN regexp_full_match(LODGEMENT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(LODGEMENT_DATE AS DATE) END AS lodgement_date,
        upper(regexp_replace(CURRENT_ENERGY_RATING, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS current_energy_rating,
        upper(regexp_replace(POTENTIAL_ENERGY_RATING, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS potential_energy_rating,
        TRY_CAST(round(TRY_CAST(trim(CURRENT_ENERGY_EFFICIENCY) AS DOUBLE)) AS SMALLINT) AS current_energy_efficiency,
        TRY_CAST(round(TRY_CAST(trim(POTENTIAL_ENERGY_EFFICIENCY) AS DOUBLE)) AS SMALLINT) AS potential_energy_efficiency,
        TRY_CAST(round(TRY_CAST(trim(ENVIRONMENT_IMPACT_CURRENT) AS DOUBLE)) AS SMALLINT) AS environment_impact_current,
        TRY_CAST(round(TRY_CAST(trim(NUMBER_HABITABLE_ROOMS) AS DOUBLE)) AS SMALLINT) AS number_habitable_rooms,
        TRY_CAST(round(TRY_CAST(trim(NUMBER_HEATED_ROOMS) AS DOUBLE)) AS SMALLINT) AS number_heated_rooms,
        TRY_CAST(round(TRY_CAST(trim(EXTENSION_COUNT) AS DOUBLE)) AS SMALLINT) AS extension_count,
        TRY_CAST(round(TRY_CAST(trim(FLAT_STOREY_COUNT) AS DOUBLE)) AS SMALLINT) AS flat_storey_count,
        TRY_CAST(round(TRY_CAST(trim(REPORT_TYPE) AS DOUBLE)) AS SMALLINT) AS report_type,
        TRY_CAST(trim(TOTAL_FLOOR_AREA) AS FLOAT) AS total_floor_area,
        TRY_CAST(trim(CO2_EMISSIONS_CURRENT) AS FLOAT) AS co2_emissions_current,
        TRY_CAST(trim(CO2_EMISS_CURR_PER_FLOOR_AREA) AS FLOAT) AS co2_emiss_curr_per_floor_area,
        TRY_CAST(trim(ENERGY_CONSUMPTION_CURRENT) AS FLOAT) AS energy_consumption_current,
        TRY_CAST(trim(HEATING_COST_CURRENT) AS FLOAT) AS heating_cost_current,
        TRY_CAST(trim(LIGHTING_COST_CURRENT) AS FLOAT) AS lighting_cost_current,
        TRY_CAST(trim(HOT_WATER_COST_CURRENT) AS FLOAT) AS hot_water_cost_current,
        upper(regexp_replace(PROPERTY_TYPE, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS property_type,
        upper(regexp_replace(BUILT_FORM, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS built_form,
        upper(regexp_replace(TRANSACTION_TYPE, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS transaction_type,
        upper(regexp_replace(MAINS_GAS_FLAG, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS mains_gas_flag,
        upper(regexp_replace(FLOOR_LEVEL, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS floor_level,
        upper(regexp_replace(FLAT_TOP_STOREY, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS flat_top_storey,
        upper(regexp_replace(MAIN_FUEL, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS main_fuel,
        upper(regexp_replace(WALLS_DESCRIPTION, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS walls_description,
        upper(regexp_replace(ROOF_DESCRIPTION, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS roof_description,
        upper(regexp_replace(MAINHEAT_DESCRIPTION, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS mainheat_description,
        upper(regexp_replace(TENURE, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS tenure,
        upper(regexp_replace(CONSTRUCTION_AGE_BAND, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS construction_age_band
    FROM energy_certs
),
stg_certs AS (
    SELECT lmk_key, address1, address2, address3, postcode,
        regexp_replace(regexp_replace(upper(concat_ws(' ', address1, address2)), '[^A-Z0-9 ]', ' ', 'g'),
                       ' {2,}', ' ', 'g') AS addr_key,
        uprn, posttown, inspection_date, lodgement_date, current_energy_rating, potential_energy_rating,
        current_energy_efficiency, potential_energy_efficiency, environment_impact_current,
        number_habitable_rooms, number_heated_rooms, extension_count, flat_storey_count, report_type,
        total_floor_area, co2_emissions_current, co2_emiss_curr_per_floor_area, energy_consumption_current,
        heating_cost_current, lighting_cost_current, hot_water_cost_current, property_type, built_form,
        transaction_type, mains_gas_flag, floor_level, flat_top_storey, main_fuel, walls_description,
        roof_description, mainheat_description, tenure, construction_age_band
    FROM certs_typed
    WHERE postcode IS NOT NULL AND postcode <> ''
    QUALIFY row_number() OVER (PARTITION BY postcode, addr_key
                               ORDER BY lodgement_date DESC NULLS LAST, lmk_key ASC NULLS LAST) = 1
),
stg_postcodes AS (
    SELECT
        regexp_replace(upper(regexp_replace(pcds, '^\p{Zs}+|\p{Zs}+$', '', 'g')),
                       '^([^\t\n\f\r ]*)[\t\n\f\r ]+', '\1 ') AS postcode,
        TRY_CAST(trim(lat) AS DOUBLE) AS lat,
        TRY_CAST(trim(long) AS DOUBLE) AS lon,
        oa21, lsoa21, msoa21, oslaua AS ladcd, rgn, ctry,
        TRY_CAST(round(TRY_CAST(trim(imd) AS DOUBLE)) AS INTEGER) AS imd_rank
    FROM postcode_dir
    WHERE TRY_CAST(trim(lat) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(lat) AS DOUBLE) <> 0
),
crime_typed AS (
    SELECT
        CASE WHEN regexp_replace(crime_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') <> '' THEN crime_id END AS crime_id,
        CASE WHEN regexp_full_match(trim(month), '[0-9]{4}-[0-9]{2}')
             THEN TRY_CAST(trim(month) || '-01' AS DATE) END AS month,
        reported_by AS force,
        TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
        TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
        regexp_replace(location, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS location,
        regexp_replace(lsoa_code, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS lsoa_code,
        regexp_replace(lsoa_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS lsoa_name,
        regexp_replace(crime_type, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS crime_type,
        regexp_replace(last_outcome_category, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS last_outcome,
        regexp_replace(context, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS context
    FROM crime_reports
),
stg_crime AS (
    SELECT crime_id, month, CAST(year(month) AS INTEGER) AS year, force, longitude, latitude, location,
           lsoa_code, lsoa_name, crime_type, last_outcome, context
    FROM crime_typed
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
grid_edges(res, edge) AS (
    VALUES (7, 1.406476), (8, 0.531414), (9, 0.200786), (10, 0.075864)
),
grid_points AS (
    SELECT DISTINCT lat, lon FROM (
        SELECT lat, lon FROM stg_postcodes
        UNION ALL SELECT latitude, longitude FROM stg_crime
    )
),
grid_axial AS (
    SELECT p.lat, p.lon, g.res,
        (sqrt(3) / 3 * (6371.0088 * radians(p.lon) * cos(radians(p.lat))) - (6371.0088 * radians(p.lat)) / 3) / g.edge AS q,
        (2.0 / 3 * (6371.0088 * radians(p.lat))) / g.edge AS r
    FROM grid_points p, grid_edges g
    WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon)
      AND abs(p.lat) <= 90 AND abs(p.lon) <= 180
),
grid_round AS (
    SELECT lat, lon, res, q, r, -q - r AS s,
        floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rs
    FROM grid_axial
),
grid_cells AS (
    SELECT lat, lon,
        max(CASE WHEN res = 7 THEN cell END) AS cell_r7,
        max(CASE WHEN res = 8 THEN cell END) AS cell_r8,
        max(CASE WHEN res = 9 THEN cell END) AS cell_r9,
        max(CASE WHEN res = 10 THEN cell END) AS cell_r10
    FROM (
        SELECT lat, lon, res,
            CAST(res AS VARCHAR) || ':' ||
            CAST(CAST(CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN -rr - rs ELSE rq END AS BIGINT) AS VARCHAR)
            || ':' ||
            CAST(CAST(CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN rr
                           WHEN abs(rs - s) > abs(rr - r) THEN rr
                           ELSE -rq - rs END AS BIGINT) AS VARCHAR) AS cell
        FROM grid_round
    )
    GROUP BY lat, lon
),
pc_cells AS (
    SELECT p.postcode, p.lat, p.lon, c.cell_r7, c.cell_r8, c.cell_r9, c.cell_r10
    FROM stg_postcodes p LEFT JOIN grid_cells c ON p.lat = c.lat AND p.lon = c.lon
),
crime_with_cells AS (
    SELECT s.crime_id, s.month, s.year, s.crime_type, s.force, s.lsoa_code, s.latitude, s.longitude,
           c.cell_r7, c.cell_r8, c.cell_r9, c.cell_r10
    FROM stg_crime s LEFT JOIN grid_cells c ON s.latitude = c.lat AND s.longitude = c.lon
),
crime_cells AS (
    SELECT * FROM crime_with_cells WHERE cell_r9 IS NOT NULL
),
crime_counts AS (
    SELECT cell_r7, cell_r8, cell_r9, cell_r10, year, month AS month_date, crime_type, count(*) AS crime_count
    FROM crime_cells
    GROUP BY ALL
),
crime_force_mode AS (
    SELECT cell_r7, cell_r8, cell_r9, cell_r10, year, month AS month_date, crime_type, force
    FROM crime_cells WHERE force IS NOT NULL
    GROUP BY cell_r7, cell_r8, cell_r9, cell_r10, year, month, crime_type, force
    QUALIFY row_number() OVER (PARTITION BY cell_r7, cell_r8, cell_r9, cell_r10, year, month, crime_type
                               ORDER BY count(*) DESC, force) = 1
),
crime_lsoa_mode AS (
    SELECT cell_r7, cell_r8, cell_r9, cell_r10, year, month AS month_date, crime_type, lsoa_code
    FROM crime_cells WHERE lsoa_code IS NOT NULL
    GROUP BY cell_r7, cell_r8, cell_r9, cell_r10, year, month, crime_type, lsoa_code
    QUALIFY row_number() OVER (PARTITION BY cell_r7, cell_r8, cell_r9, cell_r10, year, month, crime_type
                               ORDER BY count(*) DESC, lsoa_code) = 1
),
crime_long AS (
    SELECT c.cell_r7, c.cell_r8, c.cell_r9, c.cell_r10, c.year, c.month_date, c.crime_type, c.crime_count,
           f.force, l.lsoa_code
    FROM crime_counts c
    LEFT JOIN crime_force_mode f
      ON c.cell_r10 = f.cell_r10 AND c.cell_r9 = f.cell_r9 AND c.cell_r8 = f.cell_r8 AND c.cell_r7 = f.cell_r7
     AND c.year IS NOT DISTINCT FROM f.year AND c.month_date IS NOT DISTINCT FROM f.month_date
     AND c.crime_type IS NOT DISTINCT FROM f.crime_type
    LEFT JOIN crime_lsoa_mode l
      ON c.cell_r10 = l.cell_r10 AND c.cell_r9 = l.cell_r9 AND c.cell_r8 = l.cell_r8 AND c.cell_r7 = l.cell_r7
     AND c.year IS NOT DISTINCT FROM l.year AND c.month_date IS NOT DISTINCT FROM l.month_date
     AND c.crime_type IS NOT DISTINCT FROM l.crime_type
)
, sale_keys AS (
    SELECT transaction_id, postcode, addr_key FROM stg_sales_keyed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY postcode ASC NULLS LAST, addr_key ASC NULLS LAST) = 1
),
survey_cells AS (
    SELECT DISTINCT ON (release, sheet, row_no) * FROM income_cells
),
survey_release AS (
    SELECT release,
        min(CASE sheet WHEN 'Net annual income' THEN 1 WHEN 'Net income before housing costs' THEN 2
                       WHEN 'Net weekly income' THEN 3 WHEN 'Total annual income' THEN 4
                       WHEN 'Total weekly income' THEN 5 END) AS pos,
        bool_or(sheet = 'Total weekly income') AS has_total_weekly,
        bool_or(sheet = 'Total annual income') AS has_total_annual
    FROM survey_cells GROUP BY release
),
survey_choice_base AS (
    SELECT release,
        coalesce(TRY_CAST(nullif(regexp_extract(lower(release), 'financial\s+year\s+ending\s+(?:march\s+)?([0-9]{4})', 1), '') AS INTEGER),
                 TRY_CAST(nullif(regexp_extract(lower(release), '(20[0-9]{2})/[0-9]{2}', 1), '') AS INTEGER) + 1) AS fy_end,
        CASE pos WHEN 1 THEN 'Net annual income' WHEN 2 THEN 'Net income before housing costs'
                 WHEN 3 THEN 'Net weekly income' WHEN 4 THEN 'Total annual income'
                 WHEN 5 THEN 'Total weekly income' END AS sheet,
        has_total_weekly, has_total_annual
    FROM survey_release
),
survey_header AS (
    SELECT release, sheet, min(row_no) AS header_row FROM survey_cells
    WHERE row_no < 20 AND lower(regexp_replace(c0, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g')) = 'msoa code'
    GROUP BY release, sheet
),
survey_choice AS (
    SELECT b.release, b.fy_end, b.fy_end - 1 AS financial_year, b.sheet,
        coalesce(contains(lower(b.sheet), 'weekly'), false) OR (b.has_total_weekly AND NOT b.has_total_annual) AS is_weekly,
        CAST(h.header_row AS INTEGER) AS header_row
    FROM survey_choice_base b LEFT JOIN survey_header h ON b.release = h.release AND b.sheet = h.sheet
),
survey_parsed AS (
    SELECT c.release, c.sheet, c.row_no, ch.fy_end, ch.financial_year, ch.is_weekly,
        regexp_replace(c.c0, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') AS area_code,
        regexp_replace(c.c1, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') AS msoa_name,
        nullif(regexp_replace(c.c2, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g'), '') AS la_code,
        nullif(regexp_replace(c.c4, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g'), '') AS rgn_code,
        TRY_CAST(regexp_replace(regexp_replace(c.c6, '[,£]', '', 'g'), '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') AS DOUBLE) AS value
    FROM survey_cells c JOIN survey_choice ch ON c.release = ch.release AND c.sheet = ch.sheet
    WHERE ch.header_row IS NOT NULL AND c.row_no > ch.header_row
      AND regexp_full_match(regexp_replace(c.c0, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g'), '[EW][0-9]{8}')
),
survey_all_records AS (
    SELECT * EXCLUDE (value), CASE WHEN is_weekly THEN value * 52 ELSE value END AS income
    FROM survey_parsed WHERE value > 0
),
survey_records AS (
    SELECT * FROM survey_all_records WHERE fy_end IS NOT NULL
),
survey_remapped AS (
    SELECT r.*, l.msoa21cd AS new_code, coalesce(l.msoa21cd, r.area_code) AS msoa_code
    FROM survey_records r LEFT JOIN msoa_lookup l ON r.area_code = l.msoa11cd
),
survey_best AS (
    SELECT * FROM survey_remapped
    QUALIFY row_number() OVER (PARTITION BY msoa_code, financial_year ORDER BY income DESC, release, sheet, row_no) = 1
),
area_dim AS (
    SELECT msoa21, min(ladcd) AS ladcd, min(rgn) AS rgn FROM stg_postcodes WHERE msoa21 IS NOT NULL GROUP BY msoa21
),
stg_income AS (
    SELECT b.msoa_code, b.msoa_name, coalesce(d.ladcd, b.la_code) AS ladcd, coalesce(d.rgn, b.rgn_code) AS rgn,
           b.income AS net_income_mean, b.income AS net_income_median, CAST(b.financial_year AS INTEGER) AS financial_year
    FROM survey_best b LEFT JOIN area_dim d ON b.msoa_code = d.msoa21
),
income_next AS (
    SELECT *, lead(financial_year) OVER w AS y2, lead(net_income_mean) OVER w AS mean2,
           lead(net_income_median) OVER w AS med2
    FROM stg_income WINDOW w AS (PARTITION BY msoa_code ORDER BY financial_year)
),
income_gaps AS (
    SELECT *, unnest(range(financial_year + 1, y2)) AS y FROM income_next WHERE y2 - financial_year > 1
),
income_filled AS (
    SELECT msoa_code, financial_year, net_income_mean, net_income_median, ladcd, rgn, false AS is_interpolated
    FROM stg_income
    UNION ALL
    SELECT msoa_code, CAST(y AS INTEGER),
           net_income_mean + (mean2 - net_income_mean) * ((y - financial_year) / (y2 - financial_year)),
           net_income_median + (med2 - net_income_median) * ((y - financial_year) / (y2 - financial_year)),
           ladcd, rgn, true
    FROM income_gaps
)
, fz_exact AS (
    SELECT k.transaction_id, c.lmk_key
    FROM sale_keys k JOIN stg_certs c ON k.postcode = c.postcode AND k.addr_key = c.addr_key
),
fz_open AS (
    SELECT k.* FROM sale_keys k WHERE NOT EXISTS (SELECT 1 FROM fz_exact e WHERE e.transaction_id = k.transaction_id)
),
fz_addr AS (
    SELECT DISTINCT postcode, addr_key,
        array_to_string(list_sort(list_filter(regexp_split_to_array(addr_key, '[\t\n\x0B\f\r ]+'), lambda t: t <> '')), ' ') AS a
    FROM fz_open WHERE postcode IS NOT NULL AND addr_key IS NOT NULL
),
fz_cert AS (
    SELECT postcode, lmk_key,
        array_to_string(list_sort(list_filter(regexp_split_to_array(addr_key, '[\t\n\x0B\f\r ]+'), lambda t: t <> '')), ' ') AS b
    FROM stg_certs WHERE addr_key IS NOT NULL
),
fz_pairs AS (
    SELECT row_number() OVER () AS pair_id, f.postcode, f.addr_key, c.lmk_key, f.a, c.b
    FROM fz_addr f JOIN fz_cert c ON f.postcode = c.postcode
    WHERE 200.0 * least(length(f.a), length(c.b)) >= 85.0 * (length(f.a) + length(c.b))
),
fz_mask AS (
    SELECT pair_id, substr(a, pos, 1) AS ch, sum((1::HUGEINT) << (pos - 1)) AS m
    FROM (SELECT pair_id, a, unnest(range(1, length(a) + 1)) AS pos FROM fz_pairs)
    GROUP BY pair_id, ch
),
fz_lcs AS (
    WITH RECURSIVE steps(pair_id, i, v) AS (
        SELECT pair_id, 0, ((1::HUGEINT) << length(a)) - 1 FROM fz_pairs
        UNION ALL
        SELECT s.pair_id, s.i + 1,
               ((s.v + (s.v & coalesce(m.m, 0::HUGEINT))) | (s.v - (s.v & coalesce(m.m, 0::HUGEINT))))
               & (((1::HUGEINT) << length(p.a)) - 1)
        FROM steps s JOIN fz_pairs p ON s.pair_id = p.pair_id
        LEFT JOIN fz_mask m ON m.pair_id = s.pair_id AND m.ch = substr(p.b, s.i + 1, 1)
        WHERE s.i < length(p.b)
    )
    SELECT p.pair_id, p.postcode, p.addr_key, p.lmk_key,
        CASE WHEN length(p.a) + length(p.b) = 0 THEN 100.0
             ELSE 200.0 * (length(p.a) - bit_count(s.v)) / (length(p.a) + length(p.b)) END AS score
    FROM fz_pairs p JOIN steps s ON s.pair_id = p.pair_id AND s.i = length(p.b)
),
fz_scored AS (
    SELECT postcode, addr_key, lmk_key, score FROM fz_lcs WHERE score >= 85
),
fz_best AS (
    SELECT * FROM fz_scored
    QUALIFY row_number() OVER (PARTITION BY postcode, addr_key ORDER BY score DESC, lmk_key) = 1
),
stg_links AS (
    SELECT transaction_id, lmk_key, 'exact' AS match_type, 1.0::DOUBLE AS match_score FROM fz_exact
    UNION ALL
    SELECT o.transaction_id, b.lmk_key, 'fuzzy', b.score
    FROM fz_open o JOIN fz_best b ON o.postcode = b.postcode AND o.addr_key = b.addr_key
    UNION ALL
    SELECT o.transaction_id, NULL, 'unmatched', NULL
    FROM fz_open o
    WHERE NOT EXISTS (SELECT 1 FROM fz_best b WHERE o.postcode = b.postcode AND o.addr_key = b.addr_key)
),
enriched AS (
    SELECT s.transaction_id, s.price, s.transfer_date, s.transfer_year, s.transfer_month, s.postcode,
        s.property_type, s.old_new, s.duration, s.paon, s.saon, s.street, s.town_city, s.district, s.county,
        s.addr_key, l.lmk_key, l.match_type, l.match_score, c.current_energy_rating, c.potential_energy_rating,
        c.current_energy_efficiency, c.total_floor_area, c.number_habitable_rooms,
        c.property_type AS cert_property_type, c.built_form, c.construction_age_band, c.tenure, c.main_fuel,
        c.co2_emissions_current, c.lodgement_date,
        CASE WHEN c.lodgement_date IS NULL THEN NULL ELSE coalesce(c.lodgement_date <= s.transfer_date, false) END AS cert_before_sale,
        p.lat, p.lon, p.oa21, p.lsoa21, p.msoa21, p.ladcd, p.rgn, p.ctry, p.imd_rank
    FROM stg_sales_keyed s
    LEFT JOIN stg_links l ON s.transaction_id = l.transaction_id
    LEFT JOIN stg_certs c ON l.lmk_key = c.lmk_key
    LEFT JOIN stg_postcodes p ON s.postcode = p.postcode
),
tx_mart AS (
    SELECT e.*, g.cell_r7, g.cell_r8, g.cell_r9, g.cell_r10
    FROM enriched e LEFT JOIN grid_cells g ON e.lat = g.lat AND e.lon = g.lon
)
, pi_sales AS (
    SELECT m.msoa21, m.transfer_year AS year, m.price, m.property_type, m.rgn, i.net_income_median, i.is_interpolated
    FROM tx_mart m JOIN income_filled i ON m.msoa21 = i.msoa_code AND m.transfer_year = i.financial_year
    WHERE m.price > 10000 AND i.net_income_median > 1000
),
pi_regional AS (
    SELECT year, rgn, median_price, median_income, median_price / nullif(median_income, 0) AS price_to_income_ratio,
           ftb_proxy_price, ftb_proxy_price / nullif(median_income, 0) AS ftb_price_to_income, n_transactions,
           is_interpolated, false AS is_projected
    FROM (
        SELECT year, rgn, quantile_cont(price, 0.5) AS median_price,
               quantile_cont(net_income_median, 0.5) AS median_income,
               quantile_cont(price, 0.25) FILTER (WHERE property_type IN ('F', 'T')) AS ftb_proxy_price,
               count(*) AS n_transactions, bool_and(is_interpolated) AS is_interpolated
        FROM pi_sales WHERE rgn IS NOT NULL AND NOT starts_with(rgn, 'S') AND year BETWEEN 2011 AND 2022
        GROUP BY year, rgn
    ) WHERE median_price IS NOT NULL AND median_income IS NOT NULL
),
pi_national AS (
    SELECT year, 'excl_london' AS rgn, median_price, median_income,
           median_price / nullif(median_income, 0) AS price_to_income_ratio, ftb_proxy_price,
           ftb_proxy_price / nullif(median_income, 0) AS ftb_price_to_income, n_transactions, is_interpolated,
           false AS is_projected
    FROM (
        SELECT year, quantile_cont(price, 0.5) AS median_price, quantile_cont(net_income_median, 0.5) AS median_income,
               quantile_cont(price, 0.25) FILTER (WHERE property_type IN ('F', 'T')) AS ftb_proxy_price,
               count(*) AS n_transactions, bool_and(is_interpolated) AS is_interpolated
        FROM pi_sales WHERE rgn IS NOT NULL AND rgn NOT IN ('E12000007', 'S99999999') AND year BETWEEN 2011 AND 2022
        GROUP BY year
    ) WHERE median_price IS NOT NULL
),
pi_fit AS (
    SELECT rgn, count(*) AS n_points, regr_slope(median_income, CAST(year AS DOUBLE)) AS slope,
           regr_intercept(median_income, CAST(year AS DOUBLE)) AS intercept, CAST(max(year) AS INTEGER) AS anchor_year,
           arg_max(median_income, year) AS anchor_income
    FROM (SELECT * FROM pi_regional UNION ALL SELECT * FROM pi_national)
    WHERE NOT is_interpolated AND median_income IS NOT NULL
    GROUP BY rgn HAVING count(*) >= 2
),
pi_future_sales AS (
    SELECT transfer_year AS year, rgn, price, property_type FROM tx_mart
    WHERE transfer_year BETWEEN 2023 AND 2026 AND price > 10000 AND rgn IS NOT NULL
),
pi_future_prices AS (
    SELECT year, rgn, quantile_cont(price, 0.5) AS median_price,
           quantile_cont(price, 0.25) FILTER (WHERE property_type IN ('F', 'T')) AS ftb_proxy_price,
           count(*) AS n_transactions
    FROM pi_future_sales WHERE NOT starts_with(rgn, 'S') GROUP BY year, rgn
    UNION ALL
    SELECT year, 'excl_london', quantile_cont(price, 0.5),
           quantile_cont(price, 0.25) FILTER (WHERE property_type IN ('F', 'T')), count(*)
    FROM pi_future_sales WHERE rgn NOT IN ('E12000007', 'S99999999') GROUP BY year
),
pi_projected AS (
    SELECT p.year, p.rgn, p.median_price, f.median_income,
           p.median_price / nullif(f.median_income, 0) AS price_to_income_ratio, p.ftb_proxy_price,
           p.ftb_proxy_price / nullif(f.median_income, 0) AS ftb_price_to_income, p.n_transactions,
           false AS is_interpolated, true AS is_projected
    FROM (
        SELECT rgn, y AS year,
               least(greatest(intercept + slope * y, 0.85 * anchor_income), 1.15 * anchor_income) AS median_income
        FROM (SELECT *, unnest(range(2023, 2027)) AS y FROM pi_fit)
    ) f JOIN pi_future_prices p ON f.rgn = p.rgn AND f.year = p.year
),
pi_mart AS (
    SELECT * FROM pi_regional UNION ALL SELECT * FROM pi_national UNION ALL SELECT * FROM pi_projected
)
