-- Curated postings identical in every column, with their copies.
{curated}
SELECT title, company_name, city, requirements, headcount, salary_range, skills, posted_on, gender, company_intro,
       education, count(*)::BIGINT AS copies
FROM curated GROUP BY ALL
