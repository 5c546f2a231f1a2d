-- uses: delta_counters
SELECT * FROM delta_counters
