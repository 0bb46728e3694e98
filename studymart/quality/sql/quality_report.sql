-- Keys, names and stamps are never null in staging, and derived columns are valid by construction, so only the
-- checks that have a listing of their own can fail.
WITH entities(name, dimension) AS (
    VALUES ('study', 'dim_studies'), ('sponsor', 'dim_sponsors'), ('condition', 'dim_conditions'),
           ('intervention', 'dim_interventions'), ('site', 'dim_sites')
), facts AS (
    SELECT name, 'fact_study_' || name AS fact FROM entities WHERE name <> 'study'
), declared(model, checks, columns) AS (
    SELECT dimension, ['not_null', 'unique'], [name || '_key'] FROM entities
    UNION ALL SELECT dimension, ['not_null'], ['etl_created_at'] FROM entities
    UNION ALL SELECT fact, ['not_null', 'unique'], ['study_' || name || '_key'] FROM facts
    UNION ALL SELECT fact, ['not_null'], ['etl_created_at'] FROM facts
    UNION ALL SELECT fact, ['not_null', 'relationships'], ['study_key', name || '_key'] FROM facts
    UNION ALL SELECT fact, ['unique_combination'], ['study_key,' || name || '_key'] FROM facts WHERE name <> 'sponsor'
    UNION ALL VALUES
        ('dim_studies', ['not_null', 'unique'], ['nct_id']),
        ('dim_sponsors', ['not_null', 'unique'], ['sponsor_name']),
        ('dim_conditions', ['not_null', 'unique'], ['condition_name']),
        ('dim_studies', ['not_null'], ['brief_title']),
        ('dim_interventions', ['not_null'], ['intervention_type', 'intervention_name']),
        ('dim_studies', ['not_null', 'accepted_values'],
        ['overall_status', 'is_active', 'enrollment_category', 'age_group']),
        ('dim_sponsors', ['not_null', 'accepted_values'], ['sponsor_class']),
        ('fact_study_sponsor', ['not_null', 'accepted_values'], ['is_lead', 'is_collaborator']),
        ('dim_studies', ['accepted_values'], ['study_type', 'allocation', 'intervention_model', 'sex'])
), failed AS (
    SELECT model, 'not_null' AS check_name, column_name FROM check_not_null
    UNION ALL SELECT model, 'unique', column_name FROM check_unique
    UNION ALL SELECT model, 'accepted_values', column_name FROM check_accepted_values
    UNION ALL SELECT model, 'relationships', column_name FROM check_relationships
    UNION ALL SELECT model, 'unique_combination', replace(model, 'fact_study_', 'study_key,') || '_key'
    FROM check_unique_combination
)
SELECT model, check_name, column_name, count(failed.model) AS failures, failures = 0 AS passed
FROM (SELECT model, check_name, unnest(columns) AS column_name FROM declared, unnest(checks) AS _(check_name))
LEFT JOIN failed USING (model, check_name, column_name)
GROUP BY model, check_name, column_name
