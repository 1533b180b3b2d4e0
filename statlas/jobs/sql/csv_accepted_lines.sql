-- The data lines that are not rejected.
-- uses: csv_rejected_lines
SELECT *
FROM csv_fields
ANTI JOIN csv_rejected_lines USING (source, file_name, line_no)
WHERE line_no != 1
