-- Distinct raw registration rows.
SELECT DISTINCT * FROM ficha_raw
