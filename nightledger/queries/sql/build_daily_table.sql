SELECT * FROM cleaned_days(assemble_days)
