-- Postings and advertised headcount per city.
{curated}
SELECT city, count(*)::BIGINT AS postings,
       coalesce(sum(CASE WHEN regexp_full_match(headcount, '[0-9]{1,18}') THEN CAST(headcount AS BIGINT) END), 0)::BIGINT AS headcount_total,
       count(*) FILTER (WHERE NOT regexp_full_match(headcount, '[0-9]{1,18}'))::BIGINT AS headcount_unknown
FROM curated GROUP BY city
