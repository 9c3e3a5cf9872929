"""Back-office data jobs on Apache Spark: ledgers, validated loads, reports and access audits."""

__version__ = "0.1.0"
