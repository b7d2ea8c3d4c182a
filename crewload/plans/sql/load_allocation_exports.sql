-- with: parsed_exports
SELECT file_path, line_no,
       fields[list_position(header, 'Username')] AS username,
       fields[list_position(header, 'Project')] AS project,
       fields[list_position(header, 'From Date')][:10]::DATE AS from_date,
       fields[list_position(header, 'To Date')][:10]::DATE AS to_date,
       fields[list_position(header, 'Hours / Day')]::DECIMAL(12, 4) AS hours_per_day,
       fields[list_position(header, 'Role')] AS role,
       fields[list_position(header, 'Name')] AS alloc_name,
       fields[list_position(header, 'Note')] AS note
FROM parsed_exports
WHERE kind = 'allocations' AND reason IS NULL
