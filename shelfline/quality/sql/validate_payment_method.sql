select * from payments where payment_method not in ('Credit Card', 'Debit Card', 'Cash', 'Gift Card')
