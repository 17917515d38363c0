SELECT m.*, CASE WHEN m.rgn = 'excl_london' THEN 'England & Wales excl. London' ELSE r.rgn_name END AS region_name
FROM pi_mart m LEFT JOIN region_codes r ON m.rgn = r.rgn
