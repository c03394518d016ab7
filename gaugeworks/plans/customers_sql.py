"""Reference SQL for the ``customers`` jobs with their default settings."""

from gaugeworks.plans.common_sql import (
    try_cast_json,
    json_member,
    epoch_millis_expr,
    topic_records_cte,
)

_FIELD_TYPES = {
    "first_name": "VARCHAR",
    "last_name": "VARCHAR",
    "age": "INTEGER",
    "height": "FLOAT",
    "weight": "FLOAT",
    "phone_number": "VARCHAR",
    "email": "VARCHAR",
    "automated_email": "BOOLEAN",
}
_V2_FIELDS = [name for name in _FIELD_TYPES if name != "automated_email"]


def _field_status_expr(name: str) -> str:
    is_allowed_null = (
        "json_type(document, '$.phone_number') = 'NULL'"
        if name == "phone_number"
        else 0
    )
    return f"""
        {json_member("document", name, _FIELD_TYPES[name])} AS {name},
        CASE WHEN NOT json_exists(document, '$.{name}') THEN 'missing'
             WHEN {name} IS NOT NULL OR {is_allowed_null} THEN 'given' ELSE 'type' END AS {name}_is"""


def _violation_expr(name: str) -> str:
    violation_condition = (
        "= 'type'" if name in ("phone_number", "email") else "<> 'given'"
    )
    return f"if({name}_is {violation_condition}, '{name}:' || {name}_is, NULL)"


_CUSTOMERS_CTE = f"""{topic_records_cte("customers_json")},
customers AS (
    SELECT partition_no, record_offset,
           coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           {", ".join(map(_field_status_expr, _FIELD_TYPES))},
           [{", ".join(f"{name}_is" for name in _V2_FIELDS)}] AS states
    FROM (SELECT *, {try_cast_json("try(decode(record_value))")} AS document FROM records))"""

CUSTOMER_VALIDATE = f"""
WITH {_CUSTOMERS_CTE},
listed AS (
    SELECT *, if(is_object, concat_ws(',', {", ".join(map(_violation_expr, _V2_FIELDS))}),
                 'not_object') AS errors
    FROM customers)
SELECT partition_no, record_offset, errors = '' AS valid, errors FROM listed"""

CUSTOMER_APPLY_DEFAULTS = f"""
WITH {_CUSTOMERS_CTE}
SELECT partition_no, record_offset, coalesce(first_name, 'unknown') AS first_name,
       coalesce(last_name, 'unknown') AS last_name, coalesce(age, 0) AS age,
       coalesce(height, 0) AS height, coalesce(weight, 0) AS weight, phone_number,
       coalesce(email, 'missing@example.com') AS email,
       len([1 FOR state IN states IF state = 'missing'])::INTEGER AS defaulted_count
FROM customers WHERE is_object AND NOT list_contains(states, 'type')"""

CUSTOMER_AVRO_FILES = f"""
WITH {_CUSTOMERS_CTE}
SELECT first_name, last_name, age, height, weight,
       coalesce(automated_email, true) AS automated_email, NULL::VARCHAR AS not_here
FROM customers
WHERE is_object AND list_distinct(states[1:5]) = ['given'] AND automated_email_is <> 'type'"""

CUSTOMER_NAME_FILES = """
SELECT first_name, last_name, nick_name,
       first_name || ' ' || last_name || ' ' || coalesce(nick_name, 'null') AS full_name
FROM customer_profiles WHERE first_name IS NOT NULL AND last_name IS NOT NULL"""

CUSTOMER_FILES_EVOLVE = """
SELECT profile_id, reader_version, first_name, last_name, age, height, weight,
       CASE WHEN reader_version = 2 THEN NULL
            WHEN phone_number IS NULL AND email IS NULL THEN coalesce(automated_email, true)
            ELSE true END AS automated_email,
       if(reader_version = 2, phone_number, NULL) AS phone_number,
       if(reader_version = 2, coalesce(email, 'missing@example.com'), NULL) AS email
FROM (SELECT *, unnest([1, 2]) AS reader_version FROM customer_profiles)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL
  AND isfinite(height) AND isfinite(weight)"""

CUSTOMER_FLATTEN_NESTED = f"""
WITH places AS (
    SELECT *, unnest(if(len(customer_emails) > 0, range(len(customer_emails)), [-1])) AS place
    FROM customer_profiles)
SELECT profile_id, place::INTEGER AS email_position, customer_emails[place + 1] AS customer_email,
       customer_address.address AS address, customer_address.city AS city,
       coalesce(customer_address.postcode.member0, customer_address.postcode.member1::VARCHAR)
           AS postcode,
       CASE WHEN customer_address.type IN ('PO_BOX', 'PO BOX') THEN 'PO_BOX'
            WHEN customer_address.type IN ('RESIDENTIAL', 'ENTERPRISE') THEN customer_address.type
       END AS address_type,
       {epoch_millis_expr("signup_ts")} AS signup_ms
FROM places"""
