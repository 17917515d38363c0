, numbered AS (
    SELECT transaction_id, lmk_key
    FROM (SELECT transaction_id, min(uprn) AS uprn FROM sale_uprns GROUP BY transaction_id) JOIN stg_certs USING (uprn)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY lodgement_date DESC NULLS LAST, lmk_key) = 1
)
SELECT l.transaction_id, coalesce(n.lmk_key, l.lmk_key) AS lmk_key,
       CASE WHEN n.lmk_key IS NULL THEN l.match_type ELSE 'uprn' END AS match_type,
       CASE WHEN n.lmk_key IS NULL THEN l.match_score ELSE 1.0 END AS match_score
FROM stg_links l LEFT JOIN numbered n USING (transaction_id)
