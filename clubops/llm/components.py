"""Connected components, as the corpus operators use them."""

from clubops.functions.components import connected_components

__all__ = ["connected_components"]
