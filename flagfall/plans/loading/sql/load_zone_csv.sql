WITH pieces AS (
    SELECT line_no, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM zone_csv_lines
    QUALIFY line_no > min(line_no) OVER ()
),
parsed AS (
    SELECT line_no,
           [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields] AS contents,
           len(fields) = 4 AND array_to_string(fields, ',') = line_text
               AND regexp_full_match(coalesce(contents[1], ''), '[0-9]{1,18}') AS is_valid
    FROM pieces
)
SELECT line_no, is_valid, kept[1]::BIGINT AS locationid, kept[2] AS borough, kept[3] AS zonename,
       kept[4] AS service_zone
FROM (SELECT *, if(is_valid, contents, NULL) AS kept FROM parsed)
