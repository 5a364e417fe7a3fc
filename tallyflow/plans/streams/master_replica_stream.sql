SELECT * FROM master_records
