select * replace (coalesce(loyalty_points, 0) as loyalty_points) from customer_profiles
