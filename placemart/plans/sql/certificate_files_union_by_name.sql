SELECT nullif(LMK_KEY, '') AS LMK_KEY, nullif(ADDRESS1, '') AS ADDRESS1, nullif(POSTCODE, '') AS POSTCODE,
       nullif(LODGEMENT_DATE, '') AS LODGEMENT_DATE, nullif(TOTAL_FLOOR_AREA, '') AS TOTAL_FLOOR_AREA,
       CASE WHEN CAST(right(LMK_KEY, 1) AS INTEGER) >= 7 THEN NULL ELSE nullif(TENURE, '') END AS TENURE,
       CASE WHEN CAST(right(LMK_KEY, 1) AS INTEGER) >= 7 THEN NULL ELSE nullif(POSTTOWN, '') END AS POSTTOWN,
       CASE WHEN CAST(right(LMK_KEY, 1) AS INTEGER) >= 7 THEN NULL ELSE nullif(REPORT_TYPE, '') END AS REPORT_TYPE
FROM energy_certs
