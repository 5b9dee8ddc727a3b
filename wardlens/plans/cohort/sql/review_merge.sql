SELECT icustay_id, subject_id, hadm_id, review_id, reviewed_at, not_sepsis, COLUMNS('^source_')
FROM chart_reviews
WHERE coalesce(COLUMNS('^source_|^not_sepsis$'), 0) BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY icustay_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
