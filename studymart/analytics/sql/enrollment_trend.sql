SELECT *, total_enrollment - lag(total_enrollment) OVER (PARTITION BY study_type ORDER BY snapshot_date)
           AS enrollment_change
FROM (SELECT day AS snapshot_date, study_type, count(*) AS studies, count(*) FILTER (is_active) AS active_studies,
             sum(greatest(enrollment_count, 0))::BIGINT AS total_enrollment
      FROM study_states
      GROUP BY ALL)
