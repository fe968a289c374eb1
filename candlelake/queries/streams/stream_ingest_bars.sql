-- uses: ingest_snapshot_folder
SELECT * FROM ingest_snapshot_folder
