-- with: parsed_exports
SELECT file_path, line_no, reason, line FROM parsed_exports WHERE reason IS NOT NULL
