"""Customer profile validation and conversion between nested and flat records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer, when

from gaugeworks.functions.numbers import is_finite
from gaugeworks.operators.screening import Checks, required

ADDRESS_TYPES = ("PO_BOX", "RESIDENTIAL", "ENTERPRISE")


def profile_checks() -> Checks:
    """Return checks for the fields required by every version of the customer schema."""
    return {
        **required("first_name", "last_name", "age"),
        "no_finite_height": is_finite("height"),
        "no_finite_weight": is_finite("weight"),
    }


def to_nested_records(profiles: DataFrame) -> DataFrame:
    """Select each profile's nested fields, mapping the address type to an enum symbol or null."""
    normalised_type = expr(
        "if(customer_address.type = 'PO BOX', 'PO_BOX', customer_address.type)"
    )
    valid_type = when(normalised_type.isin(*ADDRESS_TYPES), normalised_type)
    address = col("customer_address").withField("type", valid_type)
    return profiles.select(
        "profile_id", "customer_emails", address.alias("customer_address"), "signup_ts"
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten records to one row per email. A record with no emails gets one row at position -1."""
    emails = posexplode_outer("customer_emails").alias("position", "customer_email")
    return records.select(
        "profile_id", emails, "customer_address.*", "signup_ts"
    ).selectExpr(
        "profile_id",
        "coalesce(position, -1) AS email_position",
        "customer_email",
        "address",
        "city",
        "coalesce(postcode.member0, string(postcode.member1)) AS postcode",
        "type AS address_type",
        "unix_millis(signup_ts) AS signup_ms",
    )
