with cohorts as (
    select customer_id, date_trunc('month', min(order_date))::date as cohort_month
    from book_orders
    where customer_id in (select id from shop_customers)
    group by all
),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by all)
select
    cohort_month,
    date_diff('month', cohort_month, order_date::date)::int as months_since,
    count(distinct customer_id) as active_customers,
    cohort_size,
    active_customers / cohort_size as retention
from book_orders join cohorts using (customer_id) join sizes using (cohort_month)
group by cohort_month, months_since, cohort_size
