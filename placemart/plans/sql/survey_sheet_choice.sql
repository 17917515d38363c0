SELECT c.release, c.fy_end, c.financial_year, c.sheet, c.is_weekly, c.header_row,
       coalesce(n.n_records, 0) AS n_records
FROM survey_choice c
LEFT JOIN (SELECT release, count(*) AS n_records FROM survey_all_records GROUP BY release) n ON c.release = n.release
