-- uses: screened_lines
SELECT folder, load_date, raw_line, CASE WHEN reason <> 'malformed' THEN collection END AS collection,
       reason
FROM screened_lines WHERE reason IS NOT NULL
