-- Each non-empty line once, with its unquoted fields; they are null if its quoting is broken.
SELECT DISTINCT dataset, file_name, line_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
FROM csv_lines
WHERE line <> ''
