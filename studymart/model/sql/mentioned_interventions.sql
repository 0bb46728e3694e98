SELECT *, left(md5(concat_ws('|', element.type, element.name)), 16) AS intervention_key,
       left(md5(study_key || '|' || intervention_key), 16) AS study_intervention_key
FROM (SELECT * EXCLUDE (doc), generate_subscripts(doc.armsInterventionsModule.interventions, 1) AS list_position,
             unnest(doc.armsInterventionsModule.interventions) AS element
      FROM landed_documents)
WHERE element.name <> ''
