-- uses: parsed_bills
SELECT row_no, mrn, admit_date, (row_no <> kept_row_no)::INT AS is_duplicate, kept_row_no, n_copies FROM parsed_bills
