-- uses: list_entries
select event_id,
    arg_min(string_value, position) filter (key = 'user_id') as user_id,
    arg_min(string_value, position) filter (key = 'user_type') as user_type,
    arg_min(string_value, position) filter (key = 'user_status') as user_status,
    arg_min(string_value, position) filter (key = 'subscription_status') as subscription_status,
    arg_min(string_value, position) filter (key = 'subscription_type') as subscription_type,
    arg_min(string_value, position) filter (key = 'loyalty_status') as loyalty_status,
    arg_min(double_value, position) filter (key = 'customer_lifetime_value') as customer_lifetime_value,
    arg_min(string_value, position) filter (key = 'first_purchase_date') as first_purchase_date,
    arg_min(string_value, position) filter (key = 'last_purchase_date') as last_purchase_date,
    arg_min(int_value, position) filter (key = 'total_purchases') as total_purchases,
    arg_min(string_value, position) filter (key = 'user_segment') as user_segment,
    arg_min(string_value, position) filter (key = 'user_cohort') as user_cohort,
    arg_min(string_value, position) filter (key = 'preferred_language') as preferred_language,
    arg_min(string_value, position) filter (key = 'account_creation_method') as account_creation_method,
    arg_min(string_value, position) filter (key = 'email_subscribe_status') as email_subscribe_status,
    arg_min(string_value, position) filter (key = 'push_subscribe_status') as push_subscribe_status
from list_entries
where list_name = 'user_properties'
group by event_id
