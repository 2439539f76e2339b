select payment_method, number_of_payments as payment_count, total_amount as total_paid
from {{plans/payment_summary}}
