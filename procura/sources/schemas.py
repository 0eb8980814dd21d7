"""Declared schemas of the thirteen purchasing tables.

Tables are always read with these schemas, never with an inferred one, so a
malformed extract fails at read time instead of silently changing a type.
Codes are strings whose padding is part of the value (creditor ``'   50000'``,
account ``'   300002'``, journal ``' 60'``); nothing here trims them.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, T = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType()

LEDGER = _schema(
    ("id", L), ("company_code", S), ("kind", S), ("subtype", S), ("account", S),
    ("creditor", S), ("order_no", S), ("item", S), ("line_no", I), ("units", D),
    ("amount", D), ("amount_cur", D), ("vat_code", S), ("vat_amount", D), ("rate", D),
    ("currency", S), ("entry_guid", S), ("linked_guid", S), ("free_field", S),
    ("version", S), ("checked", I), ("reviewed", I), ("doc_date", T), ("due_date", T),
    ("doc_no", S), ("invoice_no", S), ("text", S), ("entry_no", S), ("serial", S),
    ("project", S), ("origin", S), ("created_at", T), ("modified_at", T),
)

ORDER_LINES = _schema(
    ("id", L), ("company_code", S), ("order_no", S), ("line_no", I), ("line_guid", S),
    ("item", S), ("line_text", S), ("unit_factor", D), ("packs", D), ("price", D),
    ("gross", D), ("net", D), ("vat_code", S), ("delivery_date", T),
)

ORDER_HEADERS = _schema(
    ("order_no", S), ("company_code", S), ("creditor", S), ("currency", S), ("rate", D),
    ("order_date", T), ("status", S),
)

SUPPLIER_ITEMS = _schema(
    ("item", S), ("company_code", S), ("creditor", S), ("supplier_item", S),
    ("pack_size", D), ("purchase_vat_code", S),
)

ARTICLES = _schema(
    ("item", S), ("company_code", S), ("description", S), ("unit", S), ("created_at", T),
)

VAT_CODES = _schema(("company_code", S), ("code", S), ("percent", D), ("kind", S))

PAYMENT_TERMS = _schema(
    ("id", L), ("company_code", S), ("type", S), ("status", S), ("creditor", S),
    ("order_no", S), ("entry_no", S), ("invoice_no", S), ("match_id", S), ("batch_no", I),
    ("blocked", I), ("amount", D), ("due_date", T),
)

PAYMENTS = _schema(
    ("id", L), ("company_code", S), ("creditor", S), ("term_id", L), ("amount", D), ("paid_at", T),
)

JOURNALS = _schema(
    ("company_code", S), ("journal", S), ("abbreviation", S), ("name", S), ("type", S),
)

JOURNAL_ENTRIES = _schema(
    ("id", L), ("company_code", S), ("journal", S), ("entry_no", L), ("doc_date", T),
    ("status", S), ("entry_type", S), ("amount", D), ("opening", D), ("closing", D),
)

CAPTURED_INVOICES = _schema(
    ("id", L), ("invoice_id", S), ("creditor_name", S), ("invoice_date", T), ("amount", L),
    ("register_status", I), ("employee", S), ("captured_at", T),
)

EMPLOYEE_COMPANIES = _schema(("employee", S), ("company_code", S))

COMPANIES = _schema(
    ("company_code", S), ("company_name", S), ("database_name", S), ("home_currency", S),
    ("active", I),
)

SCHEMAS: dict[str, StructType] = {
    "ledger": LEDGER,
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "supplier_items": SUPPLIER_ITEMS,
    "articles": ARTICLES,
    "vat_codes": VAT_CODES,
    "payment_terms": PAYMENT_TERMS,
    "payments": PAYMENTS,
    "journals": JOURNALS,
    "journal_entries": JOURNAL_ENTRIES,
    "captured_invoices": CAPTURED_INVOICES,
    "employee_companies": EMPLOYEE_COMPANIES,
    "companies": COMPANIES,
}

TABLES = tuple(SCHEMAS)
