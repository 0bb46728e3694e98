SELECT *, count(*) AS n_records
FROM (SELECT 'dim_studies' AS model, 'overall_status' AS column_name, overall_status AS bad_value FROM latest_studies
      WHERE NOT is_active AND overall_status NOT IN (
          'COMPLETED', 'SUSPENDED', 'TERMINATED', 'WITHDRAWN', 'NOT_YET_RECRUITING', 'AVAILABLE', 'NO_LONGER_AVAILABLE',
          'TEMPORARILY_NOT_AVAILABLE', 'APPROVED_FOR_MARKETING', 'WITHHELD', 'UNKNOWN')
      UNION ALL SELECT 'dim_studies', 'study_type', study_type FROM latest_studies
      WHERE study_type NOT IN ('INTERVENTIONAL', 'OBSERVATIONAL', 'EXPANDED_ACCESS', 'OBSERVATIONAL_PATIENT_REGISTRY')
      UNION ALL SELECT 'dim_studies', 'allocation', allocation FROM latest_studies
      WHERE allocation NOT IN ('RANDOMIZED', 'NON_RANDOMIZED', 'NA', 'N/A')
      UNION ALL SELECT 'dim_studies', 'intervention_model', intervention_model FROM latest_studies
      WHERE intervention_model NOT IN ('SINGLE_GROUP', 'PARALLEL', 'CROSSOVER', 'FACTORIAL', 'SEQUENTIAL')
      UNION ALL SELECT 'dim_studies', 'sex', sex FROM latest_studies WHERE sex NOT IN ('ALL', 'FEMALE', 'MALE')
      UNION ALL SELECT 'dim_sponsors', 'sponsor_class', sponsor_class FROM latest_sponsors
      WHERE sponsor_class NOT IN ('INDUSTRY', 'NIH', 'FED', 'OTHER_GOV', 'NETWORK', 'OTHER', 'INDIV'))
GROUP BY ALL
