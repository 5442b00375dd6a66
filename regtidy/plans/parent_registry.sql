-- The parent registry as stored (what a lossless format conversion reads back).
SELECT * FROM cadastro_pai
