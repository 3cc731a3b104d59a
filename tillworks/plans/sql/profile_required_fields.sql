WITH counts AS (
    SELECT
        record_id,
        (first_name IS NULL)::INT AS first_name,
        (last_name IS NULL)::INT AS last_name,
        (is_alive IS NULL)::INT AS is_alive,
        (age IS NULL)::INT AS age,
        (a IS NULL)::INT AS address,
        (a IS NOT NULL AND a.street_address IS NULL)::INT AS "address.street_address",
        (a IS NOT NULL AND a.city IS NULL)::INT AS "address.city",
        (a IS NOT NULL AND a.state IS NULL)::INT AS "address.state",
        (a IS NOT NULL AND a.postal_code IS NULL)::INT AS "address.postal_code",
        (phones IS NULL)::INT AS phone_numbers,
        len([p FOR p IN phones IF p IS NULL]) AS "phone_numbers[]",
        len([p FOR p IN phones IF p IS NOT NULL AND p.type IS NULL]) AS "phone_numbers[].type",
        len([p FOR p IN phones IF p IS NOT NULL AND p.number IS NULL]) AS "phone_numbers[].number",
        (picture IS NULL)::INT AS image,
        (picture IS NOT NULL AND picture.data IS NULL)::INT AS "image.data"
    FROM (SELECT *, address AS a, phone_numbers AS phones, image AS picture FROM person_profiles)
)
SELECT record_id, field_path, missing::INT AS missing_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (record_id)) INTO NAME field_path VALUE missing)
WHERE missing > 0
