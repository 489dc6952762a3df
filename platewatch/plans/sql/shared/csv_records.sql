WITH escaped AS (
    SELECT file_id, export_date, regexp_replace(hex(content), '(..)', '%\1', 'g') AS bytes
    FROM export_files
),
-- Latin-1 bytes above 127 take two bytes in UTF-8.
decoded AS (
    SELECT file_id, export_date, url_decode(replace(replace(replace(replace(
        regexp_replace(bytes, '%([89AB])', '%c2%\1', 'g'),
        '%C', '%c3%8'), '%D', '%c3%9'), '%E', '%c3%a'), '%F', '%c3%b')) AS text
    FROM escaped
),
cut AS (
    SELECT file_id, export_date, regexp_extract_all(
        text, '("([^"]|"")*"?)?[^,\n]*(,("([^"]|"")*"?)?[^,\n]*)*') AS lines
    FROM decoded
),
fields AS (
    SELECT file_id, export_date, number, regexp_extract_all(
        ',' || regexp_replace(line, '\r$', ''), ',(("([^"]|"")*"?)?[^,]*)', 1) AS quoted
    FROM (
        SELECT file_id, export_date, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM cut)
    WHERE line NOT IN ('', chr(13))
),
unquoted AS (
    SELECT *, list_transform(quoted, lambda field: CASE WHEN starts_with(field, '"')
        THEN replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"([^"]|"")*"?', '')
        ELSE field END) AS cells
    FROM fields
)
SELECT file_id, export_date, cells, first(cells) OVER in_file AS header,
    len(cells) > len(first(cells) OVER in_file)
        OR regexp_full_match(quoted[-1], '"([^"]|"")*') AS broken
FROM unquoted
WINDOW in_file AS (PARTITION BY file_id ORDER BY number)
QUALIFY row_number() OVER in_file > 1
