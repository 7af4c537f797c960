"""Writers and readers for the published result."""

__all__ = [
]
