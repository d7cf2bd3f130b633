WITH pairs AS (
    SELECT csv.folder, csv.file_name AS csv_name, source.file_id, csv.file_id AS csv_id,
           csv.modified_at < source.modified_at AS outdated
    FROM raw_files AS source
    JOIN raw_files AS csv ON csv.folder = source.folder AND csv.file_name = source.file_name[:-5] || '.csv'
    WHERE ends_with(source.file_name, '.tbl') AND NOT source.is_dir AND NOT csv.is_dir
), expected AS (
    SELECT csv_id, array_to_string([
               CASE WHEN regexp_matches(field, '[,"]') THEN '"' || replace(field, '"', '""') || '"' ELSE field END
               FOR field IN pieces[:-2]
           ], ',') AS line_text
    FROM (SELECT *, string_split(line_text, '|') AS pieces FROM raw_lines JOIN pairs USING (file_id)) AS line
    QUALIFY ends_with(line.line_text, '|')
        AND len(pieces) = first(len(pieces)) OVER (PARTITION BY file_id ORDER BY line_seq)
), found AS (
    SELECT file_id AS csv_id, line_text FROM raw_lines
)
SELECT folder, csv_name,
       (SELECT count(*) FROM (FROM expected INTERSECT ALL FROM found) AS d WHERE d.csv_id = pairs.csv_id) AS n_matched,
       (SELECT count(*) FROM (FROM expected EXCEPT ALL FROM found) AS d WHERE d.csv_id = pairs.csv_id) AS n_missing,
       (SELECT count(*) FROM (FROM found EXCEPT ALL FROM expected) AS d WHERE d.csv_id = pairs.csv_id) AS n_extra,
       outdated
FROM pairs
