SELECT date_trunc('week', review_date)::DATE AS week_start, category, count(*) AS review_count,
       count(*) FILTER (rating <= 2) AS low_reviews, avg(rating) AS mean_rating
FROM distinct_reviews LEFT JOIN products USING (product_id)
WHERE review_date IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY ALL
