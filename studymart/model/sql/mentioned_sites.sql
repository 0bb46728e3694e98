SELECT *, left(md5(concat_ws('|', element.facility, element.city, element.country)), 16) AS site_key,
       left(md5(study_key || '|' || site_key), 16) AS study_site_key
FROM (SELECT * EXCLUDE (doc), generate_subscripts(doc.contactsLocationsModule.locations, 1) AS list_position,
             unnest(doc.contactsLocationsModule.locations) AS element
      FROM landed_documents)
WHERE element.facility <> '' OR element.city <> ''
