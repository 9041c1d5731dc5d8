-- Run dates as dd-MM-yyyy text.
SELECT request_id, strftime(run_date, '%d-%m-%Y') AS run_text FROM weather_responses
