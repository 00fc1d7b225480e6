"""Silver, Gold and customer layers derived lazily from one Bronze folder.

These are the inputs the reports and checks read.  Gold "as of" an instant is
what the incremental merge converges to: the latest version of each
transaction among rows ingested by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import analytics, customers, inventory, normalize, versions
from tillstream.session import configure
from tillstream.sources.bronze import Bronze, ingested_by

# The reporting instant of the standard daily reports (midnight UTC).
REPORT_AS_OF = "2025-01-01T00:00:00Z"


def bronze(spark: SparkSession, folder: str) -> Bronze:
    configure(spark)
    return Bronze(spark, folder)


def silver(b: Bronze, as_of: str | None = None, lenient: bool = False) -> DataFrame:
    """Silver transactions (every version) from the rows ingested by ``as_of``."""
    return normalize.silver_transactions(ingested_by(b.pos_raw, as_of), ingested_by(b.ecom_raw, as_of), lenient)


def latest(b: Bronze, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Latest Silver version of each transaction id."""
    return versions.latest_wins(silver(b, as_of))


def gold(b: Bronze, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    """Gold transactions as of ``as_of``."""
    return versions.to_gold_columns(latest(b, as_of))


def history(b: Bronze, as_of: str | None = None) -> DataFrame:
    """Customer Type 2 history from the CRM rows ingested by ``as_of``."""
    return customers.scd2_history(ingested_by(b.crm_raw, as_of))


def profiles(b: Bronze, as_of: str = REPORT_AS_OF, months: int = 6) -> DataFrame:
    """Gold customer snapshot at ``as_of``."""
    current = customers.current_versions(history(b, as_of))
    return analytics.customer_profiles(current, gold(b, as_of), as_of, months)


def silver_inventory(b: Bronze, as_of: str | None = None) -> DataFrame:
    return inventory.clean_inventory(ingested_by(b.inventory_raw, as_of))
