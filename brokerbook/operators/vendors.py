"""Build vendor records for the finance system from broker registration and modification forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nvl2,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from brokerbook.codes import DOMESTIC_UNITS, SPAIN
from brokerbook.functions.logic import decode, first_match, is_true
from brokerbook.functions.text import empty_to_null, trim_and_truncate, zero_pad
from brokerbook.operators.classifiers import lookup_classifier, get_active_classifiers
from brokerbook.operators.keyed import lookup
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.schemas import names

# Form types: new broker, broker modification and new sub-key.
NEW_BROKER = "ALTA"
MODIFICATION = "MODIFICACION"
NEW_SUBKEY = "SUBCLAVE"

# A new broker supersedes queued rows with the same tax id; a modification, those with the same vendor and entity.
REPLACEMENT_KEYS = {NEW_BROKER: ("tax_id",), MODIFICATION: ("host_code", "entity")}

UNSENT = "PTE_ENVIO"
BANK_NOT_FOUND = "NO_ENCONTRADO"

# Home country of each European entity, identified by its classifier label.
SPAIN_COUNTRY_NAME = "España"
PORTUGAL_COUNTRY_NAME = "Portugal"
HOME_COUNTRIES = {
    "CE01": SPAIN_COUNTRY_NAME,
    "CE03": PORTUGAL_COUNTRY_NAME,
    "CE14": SPAIN_COUNTRY_NAME,
}

# Payment methods for all other entities, keyed by the vendor's payment form.
FOREIGN_PAY_METHODS = {"1": "C", "2": "T", "3": "P"}

# Maximum field lengths in the finance system.
TEXT_WIDTHS = {
    "street": 60,
    "postcode": 10,
    "town": 40,
    "phone": 30,
    "email": 241,
    "tax_id": 16,
}
NAME_WIDTH = 40

TERMS_COLUMNS = (
    "case_id",
    "setting_id",
    "entity",
    "account_group",
    "pay_method",
    "pay_terms",
)
BANK_COLUMNS = (
    "case_id",
    "has_payments",
    "iban",
    "bank_key",
    "account_no",
    "bank_name",
    "bic",
)
MASTER_COLUMNS = names("""
    case_id setting_id host_code entity ledger_account account_group pay_terms vendor_name street postcode town
    country_iso region language_code phone email tax_id natural_person iban withholding_pct
""")


def deduplicate_cases(forms: DataFrame) -> DataFrame:
    """Remove duplicate forms. A redelivered case is always an exact duplicate."""
    return forms.distinct()


def add_payment_terms(cases: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Return one row per case and finance setting of its unit and channel, with that entity's payment terms."""
    settings = get_active_classifiers(classifiers, "FINANCE").selectExpr(
        "business_unit",
        "channel",
        "classifier_id AS setting_id",
        "code AS entity",
        "prefix",
        "label AS ledger_account",
    )
    business_unit = when(
        col("change_kind") == NEW_SUBKEY, DOMESTIC_UNITS[SPAIN]
    ).otherwise(col("business_unit"))
    df = lookup(
        cases, settings, {"business_unit": business_unit, "channel": "channel"}, "inner"
    )
    df = lookup_classifier(
        df,
        classifiers,
        "COUNTRY",
        {"code": "country_code"},
        country="label",
        country_iso="iso",
        in_eu="in_eu",
    )

    home_country = decode("entity", HOME_COUNTRIES)
    payment_form = col("payment_form")
    in_eu = col("in_eu")
    is_overseas_entity = home_country.isNull()
    is_domestic_vendor = home_country.eqNullSafe(col("country"))
    account_group = first_match(
        [(is_overseas_entity, "PLAT"), (is_domestic_vendor, "PNAC"), (in_eu, "PRUE")],
        "PEXT",
    )
    pay_method = first_match(
        [
            (is_overseas_entity, decode(payment_form, FOREIGN_PAY_METHODS)),
            (~is_domestic_vendor, None),
            (home_country == PORTUGAL_COUNTRY_NAME, "V"),
            (payment_form == "1", "E"),
            (
                payment_form == "2",
                first_match([(~in_eu, "O"), (col("self_billing"), "X")], "W"),
            ),
        ]
    )
    df = df.withColumns({"account_group": account_group, "pay_method": pay_method})
    return df.withColumn("pay_terms", concat(lit("000"), "pay_method")).fillna(
        "", ["pay_method", "pay_terms"]
    )


def add_bank_details(cases: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Split the IBAN into bank key and account number, and look up the names of Spanish and Portuguese banks."""
    df = cases.withColumn("iban", empty_to_null(regexp_replace("iban", r"\s", "")))
    iban = col("iban")
    country = substring("iban", 1, 2)
    bank_key = empty_to_null(substring(iban, 5, 8))
    df = lookup_classifier(
        df,
        classifiers,
        "BANK",
        {"code": when(country.isin("ES", "PT"), bank_key)},
        bank_name="label",
    )
    account_no = when(country == "PT", substring(iban, 13, 11)).otherwise(
        substr(iban, lit(15))
    )
    return df.withColumns(
        {
            "has_payments": nvl2(iban, lit("S"), lit("N")),
            "iban": substring(iban, 1, 34),
            "bank_key": bank_key,
            "account_no": empty_to_null(account_no),
            "bank_name": empty_to_null(
                coalesce(substring("bank_name", 1, 60), lit(BANK_NOT_FOUND))
            ),
            "bic": when(iban.isNotNull(), trim_and_truncate("bic", 11)),
        }
    )


def build_vendor_records(cases: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Build a complete, cleaned vendor record for each case and paying entity."""
    df = add_payment_terms(add_bank_details(cases, classifiers), classifiers)
    df = df.withColumns(
        {name: trim_and_truncate(name, width) for name, width in TEXT_WIDTHS.items()}
    )
    # Chilean tax ids have a hyphen before the check character.
    chilean_tax_id = regexp_replace("tax_id", r"(?s)\A(.*[^-])(.)\z", "$1-$2")
    cleaned_columns = {
        "host_code": concat("prefix", "host_id"),
        "vendor_name": trim_and_truncate(
            concat_ws(" ", "first_name", "surname"), NAME_WIDTH
        ),
        "region": when(col("country_iso") == "ES", zero_pad("province", 2)),
        "language_code": when(col("country") == PORTUGAL_COUNTRY_NAME, "P").otherwise(
            "S"
        ),
        "tax_id": when(lower("business_unit") == "chile", chilean_tax_id).otherwise(
            col("tax_id")
        ),
        "natural_person": when(col("person_type") == "PF", "X"),
        "withholding_pct": (col("withholding") * 100).cast("int"),
    }
    output_columns = dict.fromkeys(
        [*MASTER_COLUMNS, *TERMS_COLUMNS, *BANK_COLUMNS, "change_kind", "changed_at"]
    )
    return df.withColumns(cleaned_columns).selectExpr(*output_columns)


def build_tombstones(records: DataFrame) -> DataFrame:
    """Return a tombstone (form type, replacement keys and version) for each record that supersedes older rows."""
    key_columns = [name for key in REPLACEMENT_KEYS.values() for name in key]
    return records.where(col("change_kind").isin(*REPLACEMENT_KEYS)).select(
        "change_kind", *key_columns, "changed_at", "case_id"
    )


def update_queue(
    queue: DataFrame | None, records: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Append the records to the unsent ``queue`` and drop every row superseded by a later form.

    ``tombstones`` covers all forms received so far. A tombstone still applies even if its own form is superseded, so
    only the latest one per key matters and the result does not depend on the order in which forms arrived.
    """
    records = records.withColumn("state", lit(UNSENT))
    version = struct("changed_at", "case_id")
    df = records if queue is None else union_by_name([records, queue])
    for change_kind, key in REPLACEMENT_KEYS.items():
        latest_tombstones = (
            tombstones.where(col("change_kind") == change_kind)
            .groupBy(*key)
            .agg(F.max(version).alias("last_form"))
        )
        df = (
            lookup(df, latest_tombstones, key)
            .where(~is_true(version < col("last_form")))
            .drop("last_form")
        )
    return df
