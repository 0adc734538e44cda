"""Feature encoding types and SQL expressions for numeric features."""

from evenhand.functions.values import literal

SCALED = "scaled"  # (value - center) / scale
UNSCALED = "unscaled"  # the raw value
ABOVE = "above"  # 1 if the value is strictly above center
EQUALS = "equals"  # 1 if the string equals the category


def numeric_feature_sql(
    source_sql: str, kind: str, center: float | None, scale: float | None
) -> str:
    """Return SQL for a numeric feature; missing values and scaled constant columns encode as 0."""
    value = f"nanvl(double({source_sql}), NULL)"
    if kind == UNSCALED:
        feature = value
    elif kind == SCALED:
        feature = f"({value} - {literal(center)}) / {literal(scale)}" if scale else "0D"
    elif kind == ABOVE:
        feature = f"double({value} > {literal(center)})"
    else:
        raise ValueError(f"{kind!r} is not a kind of numeric feature")
    return f"coalesce({feature}, 0D)"
