select preferred_genre, count(preferred_genre) as customer_count
from customer_profiles
group by all
having customer_count > 0
