SELECT rgn, transfer_year, current_energy_rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY rgn, transfer_year) AS share
FROM enriched WHERE match_type IN ('exact', 'fuzzy')
GROUP BY rgn, transfer_year, current_energy_rating
