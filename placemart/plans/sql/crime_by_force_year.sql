SELECT reported_by AS force, CAST(year(CASE WHEN regexp_full_match(trim(month), '[0-9]{4}-[0-9]{2}')
                                           THEN TRY_CAST(trim(month) || '-01' AS DATE) END) AS INTEGER) AS year,
       regexp_replace(crime_type, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS crime_type,
       count(*) AS n,
       count(*) FILTER (WHERE TRY_CAST(trim(longitude) AS DOUBLE) IS NOT NULL
                          AND TRY_CAST(trim(latitude) AS DOUBLE) IS NOT NULL) AS n_located
FROM crime_reports
GROUP BY ALL
