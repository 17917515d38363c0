SELECT CAST(UPRN AS BIGINT) AS uprn, count(DISTINCT LMK_KEY) AS n_certificates,
       min(CASE WHEN regexp_full_match(LODGEMENT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(LODGEMENT_DATE AS DATE) END) AS first_lodged,
       max(CASE WHEN regexp_full_match(LODGEMENT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(LODGEMENT_DATE AS DATE) END) AS last_lodged,
       count(DISTINCT upper(regexp_replace(CURRENT_ENERGY_RATING, '^\p{Zs}+|\p{Zs}+$', '', 'g'))) AS n_ratings
FROM energy_certs WHERE UPRN IS NOT NULL GROUP BY UPRN
