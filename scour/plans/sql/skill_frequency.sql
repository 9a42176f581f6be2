-- Skill tags across skill-list lines, case-insensitive, by tag.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, line FROM skill_list_lines
), pieces AS (
    SELECT lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tag
    FROM lines, unnest(string_split(replace(replace(line, '【', ''), '】', ''), ',')) AS t(piece)
)
SELECT tag, count(*)::BIGINT AS tag_count FROM pieces WHERE tag <> '' GROUP BY tag ORDER BY tag
