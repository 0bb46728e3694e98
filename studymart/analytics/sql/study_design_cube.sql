SELECT grouping(study_type, allocation, masking, primary_purpose)::INTEGER AS totalled,
       study_type, allocation, masking, primary_purpose, count(*) AS studies,
       count(*) FILTER (is_active) AS active_studies, coalesce(sum(known_enrollment), 0)::BIGINT AS total_enrollment
FROM latest_studies
GROUP BY CUBE (study_type, allocation, masking, primary_purpose)
HAVING studies > 0
