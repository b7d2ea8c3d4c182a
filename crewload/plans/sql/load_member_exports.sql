-- with: parsed_exports
SELECT file_path, line_no,
       fields[list_position(header, 'Name')] AS name,
       fields[list_position(header, 'Acc')] AS acc,
       fields[list_position(header, 'Branch')] AS branch,
       fields[list_position(header, 'Job Title')] AS job_title,
       fields[list_position(header, 'In SDU From')][:10]::DATE AS unit_from,
       fields[list_position(header, 'In SDU To')][:10]::DATE AS unit_to,
       fields[list_position(header, 'Off Type')] AS off_type,
       fields[list_position(header, 'Off From')][:10]::DATE AS off_from,
       fields[list_position(header, 'Off To')][:10]::DATE AS off_to
FROM parsed_exports
WHERE kind = 'members' AND reason IS NULL
