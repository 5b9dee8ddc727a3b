-- uses: early_results, mortality_flags
SELECT itemid, first_careunit, death_icu, valuenum
FROM early_results JOIN mortality_flags USING (icustay_id)
QUALIFY row_number() OVER (PARTITION BY icustay_id, itemid ORDER BY charttime, valuenum DESC) = 1
