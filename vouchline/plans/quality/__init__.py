"""Validated ingestion of the exports, and data quality audits that tell data owners what to fix."""
