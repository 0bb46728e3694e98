-- The staged study rows, with the months of their dates where those are real.
SELECT *,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}(-\d{2})?') AND start_date >= '0001'
            THEN date_trunc('month', try_cast(left(start_date || '-01', 10) AS DATE))::DATE
       END AS first_month,
       CASE WHEN regexp_full_match(completion_date, '\d{4}-\d{2}(-\d{2})?') AND completion_date >= '0001'
            THEN date_trunc('month', try_cast(left(completion_date || '-01', 10) AS DATE))::DATE
       END AS last_month,
       CASE WHEN regexp_full_match(status_verified_date, '\d{4}-\d{2}(-\d{2})?') AND status_verified_date >= '0001'
            THEN date_trunc('month', try_cast(left(status_verified_date || '-01', 10) AS DATE))::DATE
       END AS verified_month
FROM stg_studies
