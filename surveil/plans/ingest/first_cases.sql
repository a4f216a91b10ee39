-- The first report of every case id.
-- uses: ingest_registry
SELECT * FROM ingest_registry
WHERE row_no IN (SELECT min(row_no) FROM ingest_registry WHERE case_id IS NOT NULL GROUP BY case_id)
