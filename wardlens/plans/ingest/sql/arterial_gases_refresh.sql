-- uses: arterial_gases
SELECT * FROM arterial_gases
