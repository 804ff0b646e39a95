"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of either documents (an integer ``doc_id`` and a ``text`` column)
or embeddings. ``tillroll.llm.queries`` applies each operator to a directory of tables.
"""
