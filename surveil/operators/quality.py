"""Data quality checks, all evaluated in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, count, inline, lit, struct, when

from surveil.schemas import LONG, TEXT, schema_of

FINDINGS_SCHEMA = schema_of(
    dataset=TEXT, check=TEXT, n_affected=LONG, action=TEXT, n_checked=LONG
)


@dataclass(frozen=True)
class Check:
    """A data quality rule with its name, the action taken and a count of affected rows.

    ``affected`` and ``checked`` are aggregate expressions. A check with no violations is reported with a count of 0,
    using the name and action in ``when_clean`` if provided, or omitted if ``only_if_found`` is set.
    """

    name: str
    action: str
    affected: Column
    checked: Column = field(default_factory=lambda: count("*"))
    only_if_found: bool = False
    when_clean: tuple[str, str] | None = None

    def finding(self, dataset: str) -> Column:
        has_violations = self.affected > 0
        clean_name, clean_action = self.when_clean or (self.name, self.action)
        finding_struct = struct(
            lit(dataset).alias("dataset"),
            when(has_violations, self.name).otherwise(clean_name).alias("check"),
            self.affected.alias("n_affected"),
            when(has_violations, self.action).otherwise(clean_action).alias("action"),
            self.checked.alias("n_checked"),
        )
        return (
            when(has_violations, finding_struct)
            if self.only_if_found
            else finding_struct
        )


def aggregate_findings(dataset: str, checks: Sequence[Check]) -> Column:
    """Return an aggregate expression for the array of findings, for use in ``agg`` or as an observed write metric."""
    return array_compact(array(*[check.finding(dataset) for check in checks]))


def quality_report(df: DataFrame, dataset: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row per reported check, with the columns of ``FINDINGS_SCHEMA``."""
    return df.agg(aggregate_findings(dataset, checks).alias("findings")).select(
        inline("findings")
    )
