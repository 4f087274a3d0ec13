"""Text preprocessing for language-model training: extraction, filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with the schema (doc_id long, text string) plus any extra
columns. Null text is treated as empty. Added columns overwrite input columns of the same name.
Operators that filter or rewrite documents pass all other columns through unchanged.
"""
