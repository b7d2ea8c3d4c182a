WITH records AS (
    SELECT *, regexp_extract(file_path, '(members|allocations)\.csv$', 1) AS kind,
           if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) || ',' AS record
    FROM export_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)+') THEN
               [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM records
    WHERE kind <> ''
), lined_up AS (
    SELECT s.*, h.fields AS header,
           if(s.kind = 'members', ['In SDU From', 'In SDU To', 'Off From', 'Off To'],
              ['From Date', 'To Date']) AS dates,
           if(s.kind = 'members', ['Name', 'Acc', 'Branch', 'Job Title', 'Off Type'],
              ['Username', 'Hours / Day']) AS others
    FROM split s LEFT JOIN split h ON h.file_path = s.file_path AND h.line_no = 1
    WHERE s.line_no > 1 AND s.line <> ''
)
SELECT file_path, line_no, line, kind, header, fields, CASE
    WHEN header IS NULL OR NOT list_has_all(header, dates || others) THEN 'bad_header'
    WHEN fields IS NOT DISTINCT FROM header THEN 'repeated_header'
    WHEN len(fields) IS DISTINCT FROM len(header) THEN 'malformed'
    WHEN list_contains([
        NOT regexp_full_match(v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            OR v LIKE '0000%' OR try_cast(v[:10] AS DATE) IS NULL
        FOR v IN [fields[list_position(header, d)] FOR d IN dates] IF v IS NOT NULL], true)
        THEN 'bad_date'
    WHEN kind = 'allocations' AND NOT regexp_full_match(
        fields[list_position(header, 'Hours / Day')], '-?\d{1,7}(\.\d+)?') THEN 'bad_hours'
    END AS reason
FROM lined_up
