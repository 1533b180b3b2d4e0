-- The non-empty lines of both deliveries with their fields; null fields if the quoting is broken.
WITH delivered AS (
    SELECT 'surveys' AS source, * FROM survey_csv_lines
    UNION ALL
    SELECT 'indicators', * FROM indicator_csv_lines
),
tokenized AS (
    SELECT
        *,
        ',' || if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS padded,
        regexp_extract_all(padded, ',("([^"]|"")*"|[^",][^,]*)?') AS tokens
    FROM delivered
    WHERE line_text != ''
)
SELECT
    source, file_name, line_no, line_text,
    CASE WHEN array_to_string(tokens, '') = padded
        THEN [if(token LIKE ',"%', replace(token[3:-2], '""', '"'), token[2:]) FOR token IN tokens]
    END AS fields
FROM tokenized
