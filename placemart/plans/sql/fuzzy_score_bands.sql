SELECT rgn,
       CAST(CASE WHEN match_score >= 95 THEN 95 WHEN match_score >= 90 THEN 90 WHEN match_score >= 85 THEN 85 END AS INTEGER) AS score_band,
       count(*) AS n_links, min(match_score) AS min_score, max(match_score) AS max_score
FROM enriched WHERE match_type = 'fuzzy' GROUP BY ALL
