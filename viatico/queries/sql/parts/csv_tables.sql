-- Common table expressions: every file's lines, the readable files, and their cells.
csv_lines AS (
    SELECT file_id, tabla, regexp_replace(file_text, '^\x{FEFF}', '') AS body,
        regexp_full_match(body, '(?:' || ${csv_field} || '[,\n])*' || ${csv_field}) AS is_closed,
        list_transform(regexp_extract_all(body, '(?:' || ${csv_field} || ',)*' || ${csv_field} || '(?:\n|$)'),
            lambda line: regexp_replace(line, '\r?\n$', '')) AS all_lines,
        list_transform(list_filter(all_lines, lambda line: line <> ''), lambda line:
            list_transform(regexp_extract_all(line || ',', '(' || ${csv_field} || '),', 1), lambda field:
                replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(field, '^"(?:[^"]|"")*"', ''))) AS lines,
        list_transform(lines[1], lambda name: replace(lower(trim(name, white_space)), ' ', '_')) AS header
    FROM (SELECT *, ${white_space} AS white_space FROM csv_files)
),
readable AS (
    SELECT file_id, tabla, header, lines[2:] AS records
    FROM csv_lines
    WHERE is_closed AND len(list_distinct(header)) = len(header)
        AND list_max(list_transform(lines, lambda line: len(line))) = len(header)
),
cells AS (
    SELECT file_id, tabla, record_no, header[place] AS column_name,
        CASE WHEN fields[place] NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN fields[place] END AS cell,
        CASE WHEN regexp_full_match(trim(cell, ' '), ${decimal_literal}) THEN cell::DOUBLE END AS as_double,
        CASE WHEN as_double = floor(as_double) THEN try_cast(try_cast(cell AS DECIMAL(38, 0)) AS BIGINT) END AS as_long
    FROM (
        SELECT *, generate_subscripts(header, 1) AS place
        FROM (SELECT file_id, tabla, header, unnest(records) AS fields, generate_subscripts(records, 1) AS record_no
            FROM readable)
    )
)
