SELECT is_interpolated, is_projected,
       CASE WHEN is_projected THEN 'projected' WHEN is_interpolated THEN 'interpolated' ELSE 'actual' END AS label,
       count(*) AS n
FROM pi_mart GROUP BY is_interpolated, is_projected
