, monthly AS (
    SELECT cell_r8, year(month_date) * 12 + month(month_date) - 1 AS m, sum(crime_count) AS n_all,
           sum(CASE WHEN crime_type = 'Violent offence' THEN crime_count ELSE 0 END) AS n_violent
    FROM crime_long WHERE month_date IS NOT NULL GROUP BY ALL
)
SELECT t.transaction_id, t.transfer_date, t.cell_r8,
       CASE WHEN t.cell_r8 IS NOT NULL THEN coalesce(
           (SELECT sum(n_all) FROM monthly c WHERE c.cell_r8 = t.cell_r8
              AND c.m BETWEEN year(t.transfer_date) * 12 + month(t.transfer_date) - 13
                          AND year(t.transfer_date) * 12 + month(t.transfer_date) - 2), 0) END::BIGINT AS crimes_prior_12m,
       CASE WHEN t.cell_r8 IS NOT NULL THEN coalesce(
           (SELECT sum(n_violent) FROM monthly c WHERE c.cell_r8 = t.cell_r8
              AND c.m BETWEEN year(t.transfer_date) * 12 + month(t.transfer_date) - 13
                          AND year(t.transfer_date) * 12 + month(t.transfer_date) - 2), 0) END::BIGINT AS violent_prior_12m
FROM tx_mart t
