-- Without ingestion_date, which is the time of the run.
SELECT * EXCLUDE (ingestion_date)
FROM ($gold_of_messages)
