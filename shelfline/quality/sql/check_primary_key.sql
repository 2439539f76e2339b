select table_name, value as key_value, n_stored, n_incoming
from {{quality/key_holders}}
where kind = 'key' and (n_stored + n_incoming > 1 or value is null)
