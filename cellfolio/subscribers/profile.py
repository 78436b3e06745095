"""Subscriber profiles derived from each subscriber's latest contract."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.text import MISSING_MARKER
from cellfolio.functions.times import compact_day, parse_dashed_date
from cellfolio.operators.ranking import get_max_row_per_key

# Values used by the customer system: yes and no; the bundled tariff marker and the family bundle
# name; the SIM-only contract marker and the label for all other contracts.
YES, NO = "是", "否"
BUNDLED, FAMILY_BUNDLE = "融合", "智慧沃家"
SIM_ONLY, OTHER = "单卡", "其他"

# The latest contract is the one that ends last. The other columns are deterministic tie-breakers.
_LATEST_CONTRACT_ORDER = (
    "contract_end",
    "payment_day",
    "contract_start",
    "c_t",
    "package_name",
    "starts",
    "duration",
    "gender",
    "birthday",
)


def get_latest_contracts(contracts: DataFrame) -> DataFrame:
    """Return the latest contract per MSISDN, including null. Dates are compared as raw strings."""
    return get_max_row_per_key(contracts, "msisdn", _LATEST_CONTRACT_ORDER)


def build_profiles(contracts: DataFrame, as_of: date) -> DataFrame:
    """Derive the age, tariff flags and contract type for each MSISDN.

    Age is in whole 365-day years on ``as_of``. The tariff name is published as ``2i2c``, and
    ``b_contract`` is yes for subscribers *without* a contract, as downstream consumers expect.
    """
    birth_date = F.coalesce(
        parse_dashed_date("birthday", followed_by="(?s) .*:"),
        compact_day("birthday", followed_by=""),
    )
    tariff = F.col("package_name")
    contract = F.col("c_t")
    contract_type = (
        F.when(contract == MISSING_MARKER, MISSING_MARKER)
        .when(contract.contains(SIM_ONLY), SIM_ONLY)
        .otherwise(OTHER)
    )
    return get_latest_contracts(contracts).select(
        "msisdn",
        F.floor(F.datediff(F.lit(as_of), birth_date) / 365).alias("age"),
        "gender",
        tariff.alias("2i2c"),
        "starts",
        "duration",
        _yes_no_flag(contract == MISSING_MARKER).alias("b_contract"),
        _yes_no_flag(tariff.contains(BUNDLED) | (tariff == FAMILY_BUNDLE)).alias(
            "b_fusion"
        ),
        _yes_no_flag(tariff == FAMILY_BUNDLE).alias("b_int_wo"),
        contract_type.alias("contract_type"),
        "contract_start",
        "contract_end",
    )


def _yes_no_flag(condition: Column) -> Column:
    return F.when(condition, YES).otherwise(NO)
