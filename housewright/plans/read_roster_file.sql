-- Valid data lines of the validation roster files, columns mapped by each file's header.
WITH l AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM roster_file_lines
), h AS (
  SELECT file_name, string_split(regexp_replace(line, '^\x{FEFF}', ''), ';') AS hdr FROM l WHERE line_no = 1
), good AS (
  SELECT file_name, hdr FROM h
  WHERE len(hdr) = 6 AND list_sort(list_distinct(hdr)) = list_sort(['Name', 'Skills', 'Job', 'Loyalty', 'Blood status', 'Wand'])
), d AS (
  SELECT l.file_name, l.line_no, good.hdr,
         regexp_extract(l.line, '^("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)$', 1) AS f1, regexp_extract(l.line, '^("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)$', 2) AS f2, regexp_extract(l.line, '^("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)$', 3) AS f3, regexp_extract(l.line, '^("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)$', 4) AS f4, regexp_extract(l.line, '^("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)$', 5) AS f5, regexp_extract(l.line, '^("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)$', 6) AS f6
  FROM l JOIN good USING (file_name)
  WHERE l.line_no > 1 AND l.line <> '' AND regexp_full_match(l.line, '^("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*);("(?:[^"]|"")*"|[^";]*)$')
), v AS (
  SELECT file_name, line_no, hdr, [CASE WHEN starts_with(f1, '"') THEN replace(substring(f1, 2, length(f1) - 2), '""', '"') WHEN f1 = '' THEN NULL ELSE f1 END, CASE WHEN starts_with(f2, '"') THEN replace(substring(f2, 2, length(f2) - 2), '""', '"') WHEN f2 = '' THEN NULL ELSE f2 END, CASE WHEN starts_with(f3, '"') THEN replace(substring(f3, 2, length(f3) - 2), '""', '"') WHEN f3 = '' THEN NULL ELSE f3 END, CASE WHEN starts_with(f4, '"') THEN replace(substring(f4, 2, length(f4) - 2), '""', '"') WHEN f4 = '' THEN NULL ELSE f4 END, CASE WHEN starts_with(f5, '"') THEN replace(substring(f5, 2, length(f5) - 2), '""', '"') WHEN f5 = '' THEN NULL ELSE f5 END, CASE WHEN starts_with(f6, '"') THEN replace(substring(f6, 2, length(f6) - 2), '""', '"') WHEN f6 = '' THEN NULL ELSE f6 END] AS vals FROM d
)
SELECT file_name, line_no,
  list_extract(vals, list_position(hdr, 'Name')) AS Name,
  list_extract(vals, list_position(hdr, 'Skills')) AS Skills,
  list_extract(vals, list_position(hdr, 'Job')) AS Job,
  list_extract(vals, list_position(hdr, 'Loyalty')) AS Loyalty,
  list_extract(vals, list_position(hdr, 'Blood status')) AS Blood_status,
  list_extract(vals, list_position(hdr, 'Wand')) AS Wand
FROM v
