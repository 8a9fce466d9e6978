"""Preparing text for language-model training: filtering, deduplication, classification, tokens and shards.

Each module holds one operator with a general DataFrame interface; ``tagmart.llm.jobs`` applies them to whole tables.
"""
