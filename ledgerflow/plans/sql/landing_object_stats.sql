-- base: landing_base
SELECT o.object_key, o.size_bytes,
       max(l.line) FILTER (WHERE l.line_no = 1) AS header,
       CAST(len(regexp_extract_all(',' || max(l.line) FILTER (WHERE l.line_no = 1), ',("(?:[^"]|"")*"|[^,]*)', 1)) AS INT) AS header_columns,
       count(l.line_no) FILTER (WHERE l.line_no <> 1) AS data_lines,
       o.size_bytes = 0 AS skipped
FROM objs o LEFT JOIN landing_lines l USING (object_key)
GROUP BY o.object_key, o.size_bytes
