"""Dry-run cleanup: report storage usage and the files eligible for deletion."""

import datetime as dt
import logging

from pyspark.sql import DataFrame

from candlelake.operators.housekeeping import (
    STORAGE_AREAS,
    LOG_RETENTION_DAYS,
    build_cleanup_plan,
    storage_usage,
)

log = logging.getLogger(__name__)


def plan_cleanup(
    inventory: DataFrame,
    as_of: dt.datetime,
    log_retention_days: int = LOG_RETENTION_DAYS,
    deep: bool = False,
) -> DataFrame:
    """Log storage usage per area and return the files eligible for deletion at ``as_of``.

    Deleting the files is left to the storage owner.
    """
    for usage in sorted(storage_usage(inventory).take(len(STORAGE_AREAS))):
        log.info("%s holds %.1f MiB in %d files.", usage.area, usage.mib, usage.files)
    return build_cleanup_plan(inventory, as_of, log_retention_days, deep)
