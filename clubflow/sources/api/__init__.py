"""Ingestion from paginated APIs.

Ingestion has two stages. `landing` stores each raw response as a row in a page table, and `pulls`
selects the pages in that table that form a complete result. Separating the stages allows parsing to
be rerun or fixed without consuming API quota again.
"""
