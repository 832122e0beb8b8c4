"""Exceptions for job failures caused by bad data rather than bugs."""

from pyspark.sql import DataFrame


class JobFailed(RuntimeError):
    """Raised when a job encounters data that needs attention. ``report`` holds the details."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report
