SELECT * FROM current_weather WHERE ingestion_timestamp::DATE = DATE '2025-03-10'
