-- Framing check per feed-B dump file.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, line FROM posting_dump_lines
), framed AS (
    SELECT file_name, byte_offset,
           CASE WHEN ends_with(s, ',') THEN left(s, length(s) - 1) ELSE s END AS rec
    FROM (SELECT *, rtrim(line, ' ' || chr(9) || chr(13)) AS s FROM lines)
), marked AS (
    SELECT *, rec NOT IN ('', '[', ']') AS is_record,
           rec NOT IN ('', '[', ']') AND NOT CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' ELSE false END
               AS is_malformed
    FROM framed
)
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_record)::BIGINT AS records,
       count(*) FILTER (WHERE is_malformed)::BIGINT AS malformed,
       arg_min(rec = '[', byte_offset) AS opens,
       coalesce(arg_max(rec = ']', byte_offset) FILTER (WHERE rec <> ''), false) AS closes
FROM marked GROUP BY file_name
