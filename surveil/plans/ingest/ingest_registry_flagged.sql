-- uses: parsed_reports
SELECT row_no, case_id, report_day AS report_date_dt, year(report_day)::INT AS report_year,
       month(report_day)::INT AS report_month, (report_day IS NULL)::INT AS date_parse_error,
       trimmed_county_fips AS county_fips,
       coalesce(regexp_full_match(trimmed_county_fips, '\d{5}'), false)::INT AS fips_valid,
       titled_condition AS condition_clean,
       contains(name, 'SALMONELLA')::INT AS is_salmonella,
       contains(name, 'CAMPYLOBACTER')::INT AS is_campylobacter,
       contains(name, 'COLI')::INT AS is_ecoli,
       contains(name, 'LISTERIA')::INT AS is_listeria,
       contains(name, 'HEPATITIS A')::INT AS is_hepatitis_a,
       contains(name, 'SHIGELLA')::INT AS is_shigella,
       contains(name, 'VIBRIO')::INT AS is_vibrio,
       contains(name, 'CRYPTOSPORIDIUM')::INT AS is_cryptosporidium
FROM (SELECT *, upper(coalesce(condition_name, '')) AS name FROM parsed_reports)
