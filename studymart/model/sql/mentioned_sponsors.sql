-- Named leads and collaborators, whether or not the document has a named lead.
SELECT * EXCLUDE (doc), element.name AS sponsor_name, element.class AS sponsor_class,
       left(md5(sponsor_name), 16) AS sponsor_key,
       if(list_position = -1, 'lead', 'collab') AS role,
       left(md5(concat_ws('|', study_key, sponsor_key, role)), 16) AS study_sponsor_key,
       coalesce(doc.sponsorCollaboratorsModule.leadSponsor.name <> '', false) AS has_named_lead
FROM (SELECT *, -1 AS list_position, doc.sponsorCollaboratorsModule.leadSponsor AS element FROM landed_documents
      UNION ALL
      SELECT *, generate_subscripts(doc.sponsorCollaboratorsModule.collaborators, 1)::INTEGER - 1,
             unnest(doc.sponsorCollaboratorsModule.collaborators)
      FROM landed_documents)
WHERE sponsor_name <> ''
