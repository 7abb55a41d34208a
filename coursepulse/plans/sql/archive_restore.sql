SELECT * FROM archive_records
