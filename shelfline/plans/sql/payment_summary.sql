select payment_method, count(*) as number_of_payments, sum(payment_amount)::bigint as total_amount
from payments
group by all
