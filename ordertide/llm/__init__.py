"""Preparing text for language-model training: quality rules, deduplication,
decontamination, scans, scoring, sharding, packing and web archives.

Every operator takes DataFrames and returns DataFrames; :mod:`ordertide.llm.jobs`
applies each one to whole tables.
"""
