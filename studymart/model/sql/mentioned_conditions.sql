SELECT *, left(md5(condition_name), 16) AS condition_key,
       left(md5(study_key || '|' || condition_key), 16) AS study_condition_key
FROM (SELECT * EXCLUDE (doc), unnest(doc.conditionsModule.conditions) AS condition_name FROM landed_documents)
WHERE condition_name <> ''
