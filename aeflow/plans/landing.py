"""Landing checks: validate raw rows and keep the ones that cannot be used apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.operators import reports as R
from aeflow.plans.store import TableStore
from aeflow.session import checkpointed

QUARANTINE_TABLE = "raw_quarantine"


def quarantine_raw(raw: DataFrame, store: TableStore) -> DataFrame:
    """Write every raw row that fails validation, with its reason, to the
    quarantine table, and return rows per reason (ok rows included).

    The classification is checkpointed once so the quarantine write and the
    counts read the same rows without parsing twice.
    """
    classified = R.classify_raw(raw).transform(checkpointed)
    store.replace(QUARANTINE_TABLE, classified.where(F.col("reason") != F.lit(R.VALID)))
    return R.reason_counts(classified)


def valid_raw(raw: DataFrame) -> DataFrame:
    """The raw rows that pass validation, unchanged."""
    return R.classify_raw(raw).where(F.col("reason") == F.lit(R.VALID)).drop("reason")
