-- Skill tag occurrences per city over curated postings.
{curated}
, tags AS (
    SELECT city, lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tag
    FROM curated, unnest(string_split(skills, ',')) AS t(piece)
)
SELECT city, tag, count(*)::BIGINT AS tag_count FROM tags WHERE tag <> '' GROUP BY city, tag
