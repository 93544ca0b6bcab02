-- One row per field of a well-formed line, read as text, as an integer and as a decimal number.
-- uses: csv_records
SELECT dataset, file_name, line_no, n_fields, place, field,
    CASE WHEN field NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN field END AS text,
    CASE WHEN regexp_full_match(field, ' *[+-]?\d+ *') THEN try_cast(field AS BIGINT) END AS whole,
    CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(field AS DOUBLE))
        THEN try_cast(field AS DOUBLE) END AS number
FROM (
    SELECT *, len(fields) AS n_fields, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM csv_records
)
