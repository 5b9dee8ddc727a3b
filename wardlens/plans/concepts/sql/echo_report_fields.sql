WITH reports AS (
    SELECT row_id, subject_id, hadm_id, regexp_split_to_array(text, '[\r\n]') AS lines
    FROM noteevents WHERE lower(trim(category, ' ')) = 'echo'
), entries AS (
    SELECT row_id, lower(regexp_extract(line, '^([ -9;-~]*):', 1)) AS label,
           nullif(trim(first(line[strpos(line, ':') + 1:] ORDER BY place), ' '), '') AS entry
    FROM (SELECT row_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM reports)
    GROUP BY ALL
)
SELECT row_id, subject_id, hadm_id,
       if(e['study time'] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d' AND e['study time'] >= '0001',
          try_strptime(e['study time'], '%Y-%m-%d %H:%M'), NULL) AS study_time,
       e['indication'] AS indication,
       if(e['height (cm)'] SIMILAR TO '\d{1,3}(\.\d+)?', e['height (cm)'], NULL)::DOUBLE AS height_cm,
       if(e['weight (kg)'] SIMILAR TO '\d{1,3}(\.\d+)?', e['weight (kg)'], NULL)::DOUBLE AS weight_kg,
       if(e['bp (mmhg)'] SIMILAR TO '\d{1,3}/\d{1,3}', split_part(e['bp (mmhg)'], '/', 1), NULL)::INT AS bp_systolic,
       if(e['bp (mmhg)'] SIMILAR TO '\d{1,3}/\d{1,3}', split_part(e['bp (mmhg)'], '/', 2), NULL)::INT AS bp_diastolic,
       if(e['heart rate'] SIMILAR TO '\d{1,3}', e['heart rate'], NULL)::INT AS heart_rate,
       e['image quality'] AS image_quality
FROM reports
LEFT JOIN (SELECT row_id, map_from_entries(list((label, entry))) AS e FROM entries GROUP BY row_id) USING (row_id)
