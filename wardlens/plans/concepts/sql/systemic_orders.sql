SELECT hadm_id, icustay_id, startdate,
       len(list_filter(
           [
               'ampicillin', 'amoxicillin', 'amikacin', 'augmentin', 'azithromycin', 'aztreonam', 'bactrim',
               'cefazolin', 'cefepime', 'cefixime', 'cefotaxime', 'cefotetan', 'cefoxitin', 'cefpodoxime',
               'ceftazidime', 'ceftriaxone', 'cefuroxime', 'cephalexin', 'clarithromycin', 'clindamycin', 'colistin',
               'dapsone', 'daptomycin', 'doxycycline', 'ertapenem', 'erythromycin', 'ethambutol', 'fosfomycin',
               'gatifloxacin', 'gentamicin', 'imipenem', 'isoniazid', 'linezolid', 'meropenem', 'metronidazole',
               'minocycline', 'nafcillin', 'neomycin', 'nitrofurantoin', 'nystatin', 'ofloxacin', 'moxifloxacin',
               'penicillin', 'piperacillin', 'pyrimethamine', 'quinupristin', 'rifampin', 'rifaximin', 'sulbactam',
               'sulfamethoxazole', 'synercid', 'tetracycline', 'tigecycline', 'timentin', 'tobramycin',
               'trimethoprim', 'unasyn', 'vancomycin'
           ],
           lambda name: contains(plain_name, name) IS TRUE
       )) > 0 AS antibiotic
FROM (SELECT *, lower(regexp_replace(drug, '[^A-Za-z]', ' ', 'g')) AS plain_name FROM prescriptions)
WHERE drug_type IN ('MAIN', 'ADDITIVE') AND route IN ('IV', 'PO', 'IV DRIP', 'PO/NG', 'SC', 'IM', 'ORAL', 'IV BOLUS')
