SELECT * FROM download_ledger
