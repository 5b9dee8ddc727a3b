-- uses: infection_source_template, review_merge
WITH notes AS (
    SELECT s.icustay_id, chartdate, category, text, min(row_id) AS row_id
    FROM icustays s JOIN noteevents n USING (subject_id)
    WHERE text <> '' AND (n.hadm_id = s.hadm_id OR n.hadm_id IS NULL AND chartdate >= date_trunc('day', intime)
                                                   AND (outtime IS NULL OR chartdate <= outtime))
    GROUP BY ALL
), dossiers AS (
    SELECT icustay_id, count(*) AS n_notes, string_agg(row_id, ',' ORDER BY chartdate NULLS LAST, row_id) AS note_ids,
           string_agg(text, chr(10) || chr(10) ORDER BY chartdate NULLS LAST, row_id) AS dossier
    FROM notes GROUP BY icustay_id
), verdicts AS (
    SELECT icustay_id,
           CASE WHEN not_sepsis = 1 THEN 'ruled_out'
                WHEN not_sepsis IS NULL OR any_source IS DISTINCT FROM 1 THEN 'incomplete'
                ELSE 'done' END AS status
    FROM (SELECT *, greatest(*COLUMNS('^source_')) AS any_source FROM review_merge)
)
SELECT subject_id, icustay_id, hadm_id, coalesce(status, 'open') AS status, coalesce(n_notes, 0) AS n_notes, note_ids, dossier
FROM infection_source_template LEFT JOIN verdicts USING (icustay_id) LEFT JOIN dossiers USING (icustay_id)
