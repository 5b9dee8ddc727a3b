-- uses: all_stay_features, review_merge
-- The last of the nine selection steps that each stay passes.
SELECT icustay_id,
       CASE WHEN flag_include = 0 THEN rules_passed
            ELSE 6 + flag_sepsis + flag_shock
                 + flag_shock * (subject_id NOT IN (SELECT subject_id FROM review_merge WHERE not_sepsis = 1))::INT
       END AS last_step
FROM all_stay_features
