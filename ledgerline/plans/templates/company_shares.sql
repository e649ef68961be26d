-- Each company's sales and its share of all, for orders from start to a month past end.
CREATE TEMPORARY VIEW period AS
SELECT CAST(CAST(:start AS DATE) AS TIMESTAMP) AS first_moment,
       CAST(add_months(CAST(:end AS DATE), 1) AS TIMESTAMP) AS end_moment;

CREATE TEMPORARY VIEW company_sales AS
SELECT c.company_id, c.name AS company_name, CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(35,4)) AS sales
FROM counted_orders o
JOIN period p ON o.ordered_at >= p.first_moment AND o.ordered_at < p.end_moment
JOIN departments d ON d.department_id = o.department_id
JOIN companies c ON c.company_id = d.company_id
LEFT JOIN order_line_stats s ON s.order_id = o.order_id
GROUP BY c.company_id, c.name;

SELECT company_id, company_name, sales,
       try_divide(CAST(sales AS DOUBLE), (SELECT CAST(sum(sales) AS DOUBLE) FROM company_sales)) AS share
FROM company_sales
ORDER BY company_id;
