select id, account_creation_date, case
    when regexp_full_match(account_creation_date, ' *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) *')
        and not contains(account_creation_date, '0000')
    then try_strptime(trim(account_creation_date), ['%Y-%m-%d', '%d/%m/%Y'])::date
end as account_created_on
from shop_customers
