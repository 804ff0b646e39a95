"""Composite sort keys encoded as a single struct column."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sort_key(*terms: str) -> Column:
    """Build a struct whose ascending order matches sorting by ``terms``, each with nulls last.

    A term is a column name, or ``-name`` for a numeric column in descending order. The key can be
    stored as a column and passed to ``min_by``, ``max_by`` and ``sort_array``.
    """
    fields = (
        f"{term.lstrip('-')} IS NULL AS missing_{index}, {term} AS value_{index}"
        for index, term in enumerate(_widen_negated_term(term) for term in terms)
    )
    return expr(f"struct({', '.join(fields)})")


def _widen_negated_term(term: str) -> str:
    """Widen a descending term to at least 64 bits so negating the minimum int cannot overflow."""
    return f"-({term[1:]} + 0L)" if term.startswith("-") else term
