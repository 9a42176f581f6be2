-- Every counter of the curated-postings job.
{curated}
, counts AS (
    SELECT 1 AS rule_order, 'records_in' AS rule, (SELECT count(*) FROM ruled) AS rows
    UNION ALL SELECT 2, 'malformed', (SELECT count(*) FROM ruled WHERE rule = 'malformed')
    UNION ALL SELECT 3, 'incomplete', (SELECT count(*) FROM ruled WHERE rule = 'incomplete')
    UNION ALL SELECT 4, 'negative_salary', (SELECT count(*) FROM ruled WHERE rule = 'negative_salary')
    UNION ALL SELECT 5, 'kept', (SELECT count(*) FROM ruled WHERE rule IS NULL)
    UNION ALL SELECT 6, 'salary_swapped', (SELECT count(*) FROM curated WHERE swapped)
    UNION ALL SELECT 7, 'salary_unknown', (SELECT count(*) FROM curated WHERE salary_range IS NULL)
    UNION ALL SELECT 8, 'date_rewritten', (SELECT count(*) FROM curated WHERE posted_on IS NOT NULL AND layout <> 0)
    UNION ALL SELECT 9, 'date_unknown', (SELECT count(*) FROM curated WHERE posted_on IS NULL)
)
SELECT rule_order, rule, rows::BIGINT AS rows FROM counts ORDER BY rule_order
