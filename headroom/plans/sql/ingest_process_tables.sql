-- Long usage rows from per-worker process tables, each read with its own header line.
-- Parts: inventory, process_tables
SELECT * FROM long
