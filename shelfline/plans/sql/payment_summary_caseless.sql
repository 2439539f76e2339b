select
    lower(rtrim(payment_method, ' ')) as method_key,
    count(distinct payment_method) as n_spellings,
    count(*) as number_of_payments,
    sum(payment_amount)::bigint as total_amount
from payments
group by all
