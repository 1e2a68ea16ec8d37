"""Continuous and incremental versions of the sales analyses.

Order lines arrive as Parquet files in a landing folder. The jobs here read
that folder as a Structured Streaming source, price each micro-batch against
static lookups, and keep their results in tables whose progress lives in a
checkpoint folder, so a restart resumes where the last committed batch ended.
"""
