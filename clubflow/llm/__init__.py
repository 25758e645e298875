"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and encoding.

Document operators read only the `doc_id` and `text` columns, so other columns may have any name.
`queries` applies each operator to a folder of tables.
"""
