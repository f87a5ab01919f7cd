"""Declared schemas of the stored tables and the webhook bodies.

Money is ``decimal(10,2)``, percentages ``decimal(5,2)``; every timestamp
is an instant (``timestamp``), read and compared as UTC.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
DAILY_MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(20, 2)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _type(name: str) -> T.DataType:
    found = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if found:
        return T.DecimalType(int(found.group(1)), int(found.group(2)))
    return _TYPES[name]


def _schema(ddl: str) -> T.StructType:
    """A StructType from ``"name type, ..."`` text; every column nullable."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


PRICING_RULES = _schema(
    "id bigint, category string, product_type string, base_take_rate decimal(5,2),"
    " minimum_price decimal(10,2), maximum_price decimal(10,2), is_active boolean,"
    " created_at timestamp, updated_at timestamp")

PRICING_RULE_UPDATES = _schema(
    "category string, product_type string, base_take_rate decimal(5,2),"
    " minimum_price decimal(10,2), maximum_price decimal(10,2), is_active boolean,"
    " submitted_at timestamp, submitted_by string")

DISCOUNT_RULES = _schema(
    "id bigint, code string, discount_type string, discount_value decimal(10,2),"
    " minimum_purchase decimal(10,2), max_uses int, current_uses int,"
    " valid_from timestamp, valid_until timestamp, is_active boolean, created_at timestamp")

DISCOUNT_RULE_UPDATES = _schema(
    "code string, discount_type string, discount_value decimal(10,2),"
    " minimum_purchase decimal(10,2), max_uses int, valid_from timestamp,"
    " valid_until timestamp, is_active boolean, submitted_at timestamp")

TRANSACTIONS = _schema(
    "id string, seller_id string, buyer_id string, category string, product_type string,"
    " gross_amount decimal(10,2), commission_amount decimal(10,2),"
    " commission_rate decimal(5,2), net_to_seller decimal(10,2), discount_code string,"
    " is_free_trial boolean, has_leakage boolean, leakage_amount decimal(10,2),"
    " created_at timestamp, processed_at timestamp")

PAYLOADS = _schema(
    "payload_id bigint, endpoint string, source string, received_at timestamp, body string")

FINDINGS = _schema(
    "id string, transaction_id string, leakage_type string, severity string,"
    " leakage_amount decimal(10,2), expected_amount decimal(10,2),"
    " actual_amount decimal(10,2), description string, status string,"
    " assigned_to string, assigned_at timestamp, resolved_at timestamp,"
    " resolution_notes string, created_at timestamp, evidence string, updated_at timestamp")

FINDING_UPDATES = _schema(
    "update_id bigint, finding_id string, new_status string, changed_by string,"
    " changed_at timestamp, notes string")

DAILY_SUMMARY = _schema(
    "report_date date, total_transactions bigint, transactions_with_leakage bigint,"
    " leakage_percentage decimal(5,2), total_leakage_amount decimal(18,2),"
    " total_findings bigint, critical_findings bigint, high_findings bigint,"
    " medium_findings bigint, low_findings bigint, top_leakage_category string,"
    " top_leakage_seller string, created_at timestamp")

RECOVERY_TEAM = _schema("slot int, email string, name string")

EXCLUDED_SELLERS = _schema("seller_id string, reason string, added_at timestamp")

# The stored tables by name.
TABLES: dict[str, T.StructType] = {
    "pricing_rules": PRICING_RULES,
    "pricing_rule_updates": PRICING_RULE_UPDATES,
    "discount_rules": DISCOUNT_RULES,
    "discount_rule_updates": DISCOUNT_RULE_UPDATES,
    "txn_ledger": TRANSACTIONS,
    "txn_payloads": PAYLOADS,
    "leakage_findings": FINDINGS,
    "finding_updates": FINDING_UPDATES,
    "daily_leakage_summary": DAILY_SUMMARY,
    "recovery_team": RECOVERY_TEAM,
    "excluded_sellers": EXCLUDED_SELLERS,
}

# Primary, unique and natural keys of the stored tables.
KEYS: dict[str, list[tuple[str, ...]]] = {
    "txn_ledger": [("id",)],
    "leakage_findings": [("id",), ("transaction_id", "leakage_type")],
    "pricing_rules": [("category", "product_type")],
    "discount_rules": [("code",)],
    "daily_leakage_summary": [("report_date",)],
}

# A transaction object in a webhook body. Every field is read as text so
# that numbers, numeric strings and booleans can be told apart and checked
# explicitly: Spark's JSON reader hands a non-string value over as its JSON
# text ("57.45", "true").
TRANSACTION_BODY_FIELDS = [
    "id", "seller_id", "buyer_id", "category", "product_type", "amount", "commission",
    "commission_rate", "net_to_seller", "discount_code", "is_free_trial", "created_at",
]
TRANSACTION_BODY = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRANSACTION_BODY_FIELDS])

DISCOUNT_REQUEST_FIELDS = [
    "transaction_id", "discount_code", "gross_amount", "commission_amount", "net_to_seller",
]
DISCOUNT_REQUEST_BODY = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in DISCOUNT_REQUEST_FIELDS])

SEVERITIES = ["critical", "high", "medium", "low"]
STATUSES = ["detected", "investigating", "recovering", "recovered", "written_off"]
DISCOUNT_TYPES = ["percentage", "fixed_amount"]
