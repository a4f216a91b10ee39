-- uses: cleaned_bills
SELECT * EXCLUDE (is_kept) FROM cleaned_bills WHERE is_kept
