"""Code dictionaries that turn raw source codes into readable labels.

Every decoder compares the code after trimming spaces and upper-casing it, so
``' m '`` and ``'M'`` decode alike.  NULL and blank codes get the ``blank``
label.  Codes that the dictionary does not know get ``unknown``: a constant, the
trimmed input (``KEEP_TRIMMED``) or NULL.

The standard dictionaries are the ones the main warehouse load uses; the
``ALT_`` dictionaries are those of the second (alternate) load, whose spellings
differ on purpose and are kept as that load defines them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Sentinel for ``unknown``: keep the trimmed raw text.
KEEP_TRIMMED = object()

# Marital status codes of the CRM customer extract.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
ALT_MARITAL_STATUS = {"S": "Single", "M": "Marriage"}

# Gender codes of the CRM customer extract (both loads agree).
CRM_GENDER = {"F": "Female", "M": "Male"}

# Gender codes of the ERP demographics extract.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# The alternate load maps the full word FEMALE to Male; kept as it is written there.
ALT_ERP_GENDER = {"F": "Female", "FEMALE": "Male", "M": "Male", "MALE": "Male"}

# Product line codes of the CRM product extract.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ALT_PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Sport", "T": "Touring"}

# Country codes of the ERP location extract; other countries keep their trimmed text.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}
# The alternate load maps a closed list of codes and names; anything else becomes NULL.
ALT_COUNTRY = {
    "DE": "Germany",
    "GERMANY": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
    "AUSTRALIA": "Australia",
    "UNITED KINGDOM": "United Kingdom",
    "CANADA": "Canada",
    "FRANCE": "France",
}


def normalized_code(c: Column) -> Column:
    """The form codes are compared in: spaces trimmed, upper case."""
    return F.upper(F.trim(c))


def decode(c: Column, mapping: dict[str, str], unknown=NOT_AVAILABLE, blank=NOT_AVAILABLE) -> Column:
    """Label for code ``c`` by ``mapping``; see the module docstring for NULL and unknown codes."""
    code = normalized_code(c)
    labels: dict[str, list[str]] = {}
    for raw, label in mapping.items():
        labels.setdefault(label, []).append(raw.upper())
    expr = F.when(c.isNull() | (code == F.lit("")), F.lit(blank))
    for label, raws in labels.items():
        expr = expr.when(code.isin(*raws), F.lit(label))
    if unknown is KEEP_TRIMMED:
        return expr.otherwise(F.trim(c))
    return expr.otherwise(F.lit(unknown))


def marital_status(c: Column) -> Column:
    return decode(c, MARITAL_STATUS)


def alt_marital_status(c: Column) -> Column:
    return decode(c, ALT_MARITAL_STATUS)


def crm_gender(c: Column) -> Column:
    return decode(c, CRM_GENDER)


def erp_gender(c: Column) -> Column:
    return decode(c, ERP_GENDER)


def alt_erp_gender(c: Column) -> Column:
    return decode(c, ALT_ERP_GENDER)


def product_line(c: Column) -> Column:
    return decode(c, PRODUCT_LINE)


def alt_product_line(c: Column) -> Column:
    return decode(c, ALT_PRODUCT_LINE)


def country(c: Column) -> Column:
    return decode(c, COUNTRY, unknown=KEEP_TRIMMED)


def alt_country(c: Column) -> Column:
    return decode(c, ALT_COUNTRY, unknown=None)
