"""DuckDB SQL fragments shared by the reference queries. All of them assume the UTC time zone."""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite decimal number, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def parse_timestamp_sql(text: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses ``text`` as a timestamp, yielding null unless it matches ``fmt`` exactly."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"(CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '{fmt}') = {text} THEN {parsed}::TIMESTAMPTZ END)"


def pearson(x: str, y: str) -> str:
    """Return SQL for the rounded Pearson coefficient, yielding 0 if either input is constant."""
    return f"(CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN round(corr({x}, {y}), 9) ELSE 0 END)"
