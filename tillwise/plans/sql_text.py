"""String helpers for building the reports' reference SQL queries."""

from collections.abc import Sequence


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def build_null_propagating_aggs(agg_func: str, columns: Sequence[str]) -> str:
    """Build an aggregate expression per column that returns null if any input is null or non-finite."""
    return expand_template(
        f"if(count(*) FILTER (isfinite(@)) = count(*), {agg_func}(@), NULL) AS @",
        columns,
    )
