-- Each known patient's most recently updated raw row (null and placeholder ids left out).
SELECT * FROM ficha_raw
WHERE id_paciente IS NOT NULL AND id_paciente <> '00000000000000000000000000000000'
QUALIFY row_number() OVER (PARTITION BY id_paciente ORDER BY updated_at DESC) = 1
