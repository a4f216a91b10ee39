-- After the last batch the stream has built the same table as the batch job.
-- uses: ingest_discharges
SELECT * FROM ingest_discharges
