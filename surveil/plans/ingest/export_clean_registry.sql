-- The export loses nothing.
-- uses: ingest_registry
SELECT * FROM ingest_registry
