select distinct change_id, op, review_id, reviews.rating as stored_rating,
    case when id is null then 'no_match' when op = 'delete_review' then 'deleted' else 'rejected' end as outcome
from change_requests left join reviews on review_id = id
where op in ('update_review', 'delete_review')
