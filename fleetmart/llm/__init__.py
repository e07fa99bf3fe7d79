"""Operators for preparing training text for language models: filtering,
deduplication, decontamination, redaction, classification, scoring, mixing and
archiving.  Each module holds one operator; ``jobs`` applies them to tables.
"""
