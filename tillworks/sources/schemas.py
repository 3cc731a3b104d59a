"""Explicit schemas for the shop's inputs, which avoid a schema inference pass over the files.

Every field is nullable except ``delivered_on``, the date on which a row's file arrived. Batch loads
and streams use it to determine the latest version of a row.
"""

CLIENT_ORDERS = (
    "id string, client_id string, product_id string, quantity bigint, total double, "
    "ordered_at string, delivered_on date"
)

STOCK_ORDERS = (
    "id string, product_id string, quantity bigint, total double, "
    "ordered_at string, delivered_on date"
)

SHOP_CLIENTS = (
    "id string, name string, gender string, country string, "
    "registration_date string, delivered_on date"
)

PERSON_PROFILES = (
    "record_id bigint, first_name string, last_name string, is_alive boolean, age bigint, "
    "address struct<street_address: string, city: string, state: string, postal_code: bigint>, "
    "phone_numbers array<struct<type: string, number: string>>, "
    "image struct<data: string>"
)

# Order and profile schemas with the source systems' field names.
ORDER_FEED = (
    "id string, client_id string, product_id string, quantity bigint, total double, "
    "timestamp string"
)

PROFILE_FEED = (
    "firstName string, lastName string, isAlive boolean, age bigint, "
    "address struct<streetAddress: string, city: string, state: string, postalCode: bigint>, "
    "phoneNumbers array<struct<type: string, number: string>>, "
    "image struct<data: string>"
)

# Accepts snake_case or camelCase field names. Unused variants are null and omitted from JSON output.
ANY_PROFILE = (
    "record_id bigint, first_name string, firstName string, last_name string, lastName string, "
    "is_alive boolean, isAlive boolean, age bigint, "
    "address struct<street_address: string, streetAddress: string, city: string, state: string, "
    "postal_code: bigint, postalCode: bigint>, "
    "phone_numbers array<struct<type: string, number: string>>, "
    "phoneNumbers array<struct<type: string, number: string>>, "
    "image struct<data: string>"
)
