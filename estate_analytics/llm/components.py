"""Connected components, for the text operators."""

from estate_analytics.operators.components import connected_components

__all__ = ["connected_components"]
