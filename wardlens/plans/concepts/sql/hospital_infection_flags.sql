SELECT icustay_id, list_contains(codes, '99731')::INT AS noso_vap, list_contains(codes, '99664')::INT AS noso_urinary,
       list_contains(codes, '99932')::INT AS noso_cvc, list_contains(codes, '99931')::INT AS noso_cvc_other
FROM icustays
LEFT JOIN (SELECT hadm_id, list(coalesce(icd9_code, '')) AS codes FROM diagnoses_icd GROUP BY hadm_id) USING (hadm_id)
