"""Connected components, as the corpus operators use them."""

from procura.operators.components import connected_components

__all__ = ["connected_components"]
