"""Helpers for quoting and cleaning column and field names, and validating them against warehouse rules."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, replace, substr, when

# Reserved words that the SQL warehouse rejects as column names.
RESERVED_WORDS = frozenset("""
    AES128 AES256 ALL ALLOWOVERWRITE ANALYSE ANALYZE AND ANY ARRAY AS ASC AUTHORIZATION AZ64
    BACKUP BETWEEN BINARY BLANKSASNULL BOTH BYTEDICT BZIP2 CASE CAST CHECK COLLATE COLUMN CONNECT
    CONSTRAINT CREATE CREDENTIALS CROSS CURRENT_DATE CURRENT_TIME CURRENT_TIMESTAMP CURRENT_USER
    CURRENT_USER_ID DEFAULT DEFERRABLE DEFLATE DEFRAG DELTA DELTA32K DESC DISABLE DISTINCT DO ELSE
    EMPTYASNULL ENABLE ENCODE ENCRYPT ENCRYPTION END EXCEPT EXPLICIT FALSE FOR FOREIGN FREEZE FROM
    FULL GLOBALDICT256 GLOBALDICT64K GRANT GROUP GZIP HAVING IDENTITY IGNORE ILIKE IN INITIALLY
    INNER INTERSECT INTERVAL INTO IS ISNULL JOIN LANGUAGE LEADING LEFT LIKE LIMIT LOCALTIME
    LOCALTIMESTAMP LUN LUNS LZO LZOP MINUS MOSTLY16 MOSTLY32 MOSTLY8 NATURAL NEW NOT NOTNULL NULL
    NULLS OFF OFFLINE OFFSET OID OLD ON ONLY OPEN OR ORDER OUTER OVERLAPS PARALLEL PARTITION
    PERCENT PERMISSIONS PIVOT PLACING PRIMARY RAW READRATIO RECOVER REFERENCES REJECTLOG RESORT
    RESPECT RESTORE RIGHT SELECT SESSION_USER SIMILAR SNAPSHOT SOME START SYSDATE SYSTEM TABLE TAG
    TDES TEXT255 TEXT32K THEN TIMESTAMP TO TOP TRAILING TRUE TRUNCATECOLUMNS UNION UNIQUE UNNEST
    UNPIVOT USER USING VERBOSE WALLET WHEN WHERE WITH WITHOUT
    """.split())
RESERVED_SUFFIX = "_column"


def quoted(name: str) -> str:
    """Quote `name` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def clean_field_name(name: Column) -> Column:
    """Strip one leading underscore if present; otherwise remove all double quotes."""
    return when(name.startswith("_"), substr(name, lit(2))).otherwise(
        replace(name, lit('"'))
    )


def name_verdict(name: Column, reserved: Collection[str] = RESERVED_WORDS) -> Column:
    """Validate a column name against warehouse rules, returning 'reserved', 'white_space' or 'ok'."""
    return (
        when(lower(name).isin(sorted(word.lower() for word in reserved)), "reserved")
        .when(name.rlike(r"(?U)\s"), "white_space")
        .otherwise("ok")
    )
