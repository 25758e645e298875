"""DuckDB SQL for the expected rows when the exported files are read back."""

_PROCESSED_DATE_SQL = "TIMESTAMP '2025-04-15 06:00:00' AS processed_date"

CONTACTS_CSV_EXPORT = f"""
    SELECT account_id, nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
           NULL::VARCHAR AS nickname, nullif(email, '') AS email, nullif(notes, '') AS notes, {_PROCESSED_DATE_SQL}
    FROM fan_contacts
"""


def _sanitize_xml_sql(col_name: str) -> str:
    invalid_chars = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
    return f"nullif(regexp_replace({col_name}, '{invalid_chars}', '', 'g'), '') AS {col_name}"


CONTACTS_XML_EXPORT = f"""
    SELECT account_id, {_sanitize_xml_sql("first_name")}, {_sanitize_xml_sql("last_name")}, {_sanitize_xml_sql("email")},
           lifetime_spend, created_at, {_PROCESSED_DATE_SQL}
    FROM fan_contacts
"""
