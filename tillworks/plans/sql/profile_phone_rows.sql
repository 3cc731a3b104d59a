SELECT
    record_id,
    phone_no::INT AS phone_no,
    first_name,
    last_name,
    address.city,
    address.state,
    address.postal_code,
    phone_numbers[phone_no].type AS phone_type,
    phone_numbers[phone_no].number AS phone_number
FROM (
    SELECT
        *,
        unnest(if(len(phone_numbers) > 0, generate_series(1, len(phone_numbers)), [0])) AS phone_no
    FROM person_profiles
)
