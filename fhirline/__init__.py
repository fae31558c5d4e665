"""Spark-native ingestion of HL7 FHIR Organization submissions.

Submissions are admitted against a route registry, landed under canonical names, validated
file by file, staged as Parquet partitioned by source file, and merged by key into the
organization and qualification tables, while a ledger records every file's status.
"""
