WITH files AS (
    SELECT file_id, source_system, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM feed_files
    WHERE source_system IN ('source_a', 'source_c')
), records AS (
    SELECT file_id, source_system, generate_subscripts(lines, 1) - 1 AS record_no,
        list_transform(regexp_extract_all(',' || unnest(lines), ',((?:"[^"]*"|[^",])*)', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM files
), named AS (
    SELECT record.*, record.cells[len(header.cells) + 1:] AS surplus,
        list_transform(
            if(record.source_system = 'source_a',
                ['member_id', 'first_name', 'last_name', 'date_of_birth', 'ssn_last4', 'zip', 'plan_code'],
                ['memberIdentifier', 'givenName', 'familyName', 'birthDate', 'taxIdLast4', 'postal_code', 'planName']),
            lambda name: record.cells[list_position(header.cells, name)]) AS fields
    FROM records record JOIN records header ON header.file_id = record.file_id AND header.record_no = 0
    WHERE record.record_no > 0
)
SELECT file_id, record_no, source_system, fields[1] AS member_id, fields[2] AS first_name, fields[3] AS last_name,
    fields[4] AS birth_date, fields[5] AS ssn, fields[6] AS zip, fields[7] AS plan, surplus
FROM named
