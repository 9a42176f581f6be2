-- Curated postings per calendar month of the posting date.
{curated}
SELECT date_trunc('month', posted_on)::DATE AS month, count(*)::BIGINT AS postings,
       count(*) FILTER (WHERE contains(title, '大数据'))::BIGINT AS big_data_postings
FROM curated GROUP BY 1
