"""Validation results and quarantine handling for invalid input rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kindred.sources import files


class BadInputError(ValueError):
    """Raised when a job's input fails validation."""


@dataclass(frozen=True)
class ValidationResult:
    """An input split into valid rows and rejected rows, which have a ``reason`` column."""

    good: DataFrame
    bad: DataFrame

    def accept(
        self, quarantine_path: str | None = None, strict: bool = False
    ) -> DataFrame:
        """Handle the rejected rows and return the valid ones.

        In ``strict`` mode, raise if any row was rejected. Otherwise write rejected rows to
        a new Parquet table at ``quarantine_path``, if given.
        """
        if strict:
            self.refuse_bad()
        elif quarantine_path is not None:
            self.save_bad(quarantine_path)
        return self.good

    def refuse_bad(self) -> None:
        """Raise ``BadInputError`` with an example row if any row was rejected."""
        rejected_row = self.bad.first()
        if rejected_row is not None:
            raise BadInputError(
                f"unusable input ({rejected_row.reason}): {rejected_row.asDict()!r:.300}"
            )

    def save_bad(self, path: str) -> DataFrame:
        """Write the rejected rows to a new Parquet table and return a DataFrame that reads from it."""
        spark = self.bad.sparkSession
        with files.published(spark, path) as staging_path:
            self.bad.write.parquet(staging_path)
        return spark.read.schema(self.bad.schema).parquet(path)
