"""Rebuild the raw table's payloads from its stored pages after the extraction logic changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.operators.pages.extraction import reextract_payloads
from whistlebook.plans.raw_table import RawTable
from whistlebook.sources.findings import FindingsStore
from whistlebook.sources.schemas import RAW_KEY
from whistlebook.sources.scratch import materialize, scratch_scope


def rebuild_payloads(
    raw: DataFrame, target_table: RawTable, findings: FindingsStore
) -> DataFrame:
    """Overwrite `target_table` with the rows of `raw`, re-extracting each stored page without refetching it.

    Returns each row's `outcome`, also recorded as the finding `reextraction`. Review it before replacing the original
    table with the rebuilt one.
    """
    with scratch_scope(raw.sparkSession):
        reextracted = materialize(reextract_payloads(raw), "reextracted")
        target_table.load(reextracted)
        has_payload = F.isnotnull("payload_json").alias("has_payload")
        outcomes = reextracted.select(
            "id", *RAW_KEY, "outcome", "extraction_method", has_payload
        )
        return findings.record(
            "reextraction", outcomes, F.col("outcome").isin("changed", "gained", "lost")
        )
