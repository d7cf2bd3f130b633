WITH lines AS (
    SELECT *, (len(string_split(line_text, '|')) - 1)::INTEGER AS n_pipes
    FROM raw_lines
    JOIN raw_files USING (file_id)
    WHERE NOT is_dir AND ends_with(file_name, '.tbl')
), widths AS (
    SELECT file_id, arg_min(n_pipes, line_seq) AS first_line_width,
           first(n_pipes ORDER BY n DESC, n_pipes) AS usual_width
    FROM (SELECT *, count(*) OVER (PARTITION BY file_id, n_pipes) AS n FROM lines)
    GROUP BY file_id
)
SELECT folder, file_name, n_pipes, ends_with(line_text, '|') AS ends_in_pipe, count(*) AS n_lines,
       max(length(line_text))::INTEGER AS max_chars, first_line_width, usual_width
FROM lines
JOIN widths USING (file_id)
GROUP BY ALL
