-- Curated feed-B postings: cleaning, larger-first salary range, posting dates in seven layouts.
{curated}
SELECT title, company_name, city, requirements, headcount, salary_range, skills, posted_on, gender, company_intro, education FROM curated
