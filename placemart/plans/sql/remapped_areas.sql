SELECT DISTINCT ON (release, area_code) release, area_code AS old_code, new_code, financial_year
FROM survey_remapped WHERE new_code IS NOT NULL AND new_code <> area_code
