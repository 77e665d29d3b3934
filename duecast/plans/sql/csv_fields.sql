-- Every cell of every delivered line, unquoted, with its place in the line.
SELECT file_name, line_no, generate_subscripts(cells, 1) AS place,
       unnest(list_transform(cells, lambda cell:
           CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)) AS cell
FROM (SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS cells
      FROM csv_lines
      WHERE line_text <> '')
