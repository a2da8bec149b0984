SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1) AS date_text,
       CASE WHEN regexp_full_match(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '[0-9]{8}')
            THEN TRY_CAST(try_strptime(split_part(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^_]*$'), '.', 1), '%Y%m%d') AS DATE) END AS date_reported,
       CAST(count(*) AS BIGINT) AS lines
FROM report_lines GROUP BY file_path
