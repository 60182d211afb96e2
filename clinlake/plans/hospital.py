"""Named jobs on inpatient stays, for planning beds and following patients after discharge."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import stays
from clinlake.plans.layers import Silver
from clinlake.session import checkpointed

log = logging.getLogger(__name__)


def hospital_census(spark: SparkSession, source: str) -> DataFrame:
    """How full each hospital is every day; logs how many inpatient visits lack a usable period."""
    rows = checkpointed(stays.inpatient_visits(Silver(spark, source).encounter, "service_provider"))
    log.info("inpatient visits without a usable period: %s", rows.where("not usable").count())
    return stays.hospital_census(rows.where("usable"))


def time_to_readmission(spark: SparkSession, source: str) -> DataFrame:
    """How long patients stay out of hospital after discharge, by reason of the stay."""
    s = Silver(spark, source)
    rows = stays.inpatient_visits(s.encounter, "reason_snomed", "reason_display")
    return stays.time_to_readmission(s.patient, rows.where("usable"))
