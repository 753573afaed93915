-- Captures with their wall-clock stamp.
SELECT *, date_trunc('second', timezone('UTC', captured_at)) + INTERVAL 10 HOUR AS retrieved_at
FROM captures
