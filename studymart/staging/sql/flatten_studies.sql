SELECT study_key, nct_id,
       doc.identificationModule.briefTitle AS brief_title,
       doc.identificationModule.officialTitle AS official_title,
       doc.identificationModule.acronym AS acronym,
       doc.identificationModule.orgStudyIdInfo.id AS org_study_id,
       doc.descriptionModule.briefSummary AS brief_summary,
       doc.descriptionModule.detailedDescription AS detailed_description,
       doc.statusModule.overallStatus AS overall_status,
       doc.statusModule.statusVerifiedDate AS status_verified_date,
       doc.statusModule.startDateStruct.date AS start_date,
       doc.statusModule.startDateStruct.type AS start_date_type,
       doc.statusModule.completionDateStruct.date AS completion_date,
       doc.statusModule.completionDateStruct.type AS completion_date_type,
       doc.statusModule.primaryCompletionDateStruct.date AS primary_completion_date,
       doc.statusModule.primaryCompletionDateStruct.type AS primary_completion_date_type,
       doc.statusModule.whyStopped AS why_stopped,
       doc.statusModule.expandedAccessInfo.hasExpandedAccess AS has_expanded_access,
       doc.statusModule.lastUpdatePostDateStruct.date AS source_last_updated_date,
       doc.statusModule.lastUpdatePostDateStruct.type AS source_last_updated_date_type,
       doc.designModule.studyType AS study_type,
       doc.designModule.enrollmentInfo.count AS enrollment_count,
       doc.designModule.enrollmentInfo.type AS enrollment_type,
       doc.designModule.designInfo.allocation AS allocation,
       doc.designModule.designInfo.interventionModel AS intervention_model,
       doc.designModule.designInfo.primaryPurpose AS primary_purpose,
       doc.designModule.designInfo.maskingInfo.masking AS masking,
       doc.designModule.designInfo.maskingInfo.maskingDescription AS masking_description,
       doc.designModule.patientRegistry AS patient_registry,
       doc.designModule.targetDuration AS target_duration,
       doc.eligibilityModule.eligibilityCriteria AS eligibility_criteria,
       doc.eligibilityModule.healthyVolunteers AS healthy_volunteers,
       doc.eligibilityModule.sex AS sex,
       try_cast(regexp_extract(doc.eligibilityModule.minimumAge, '^\s*([+-]?\d+)(\s|$)', 1) AS INTEGER)
           AS minimum_age_years,
       try_cast(regexp_extract(doc.eligibilityModule.maximumAge, '^\s*([+-]?\d+)(\s|$)', 1) AS INTEGER)
           AS maximum_age_years,
       doc.oversightModule.oversightHasDmc AS has_dmc,
       doc.oversightModule.isFdaRegulatedDrug AS is_fda_regulated_drug,
       doc.oversightModule.isFdaRegulatedDevice AS is_fda_regulated_device,
       etl_created_at
FROM first_copies
