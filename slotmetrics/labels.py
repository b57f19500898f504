"""Display labels for reports. Callers can override the three labels below and any column name."""

from collections.abc import Mapping

# Fallback publishers: OTHER if the slot name matches no keyword, UNKNOWN if the slot has no name.
OTHER = "other"
UNKNOWN = "unknown"
# Shown in place of the slot ID in subtotal rows.
SUBTOTAL_MARKER = "TOTAL"

Labels = Mapping[str, str] | None


def label(key: str, labels: Labels) -> str:
    """Return the custom label for ``key``, falling back to the key itself."""
    return (labels or {}).get(key, key)
