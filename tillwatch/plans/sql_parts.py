"""SQL fragment builders shared by the DuckDB queries."""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def exact_ratio_sql(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Build SQL for a decimal ratio of integers, rounded half away from zero.

    The result is null if the denominator is zero.
    """
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = f"((2 * abs({numerator}) * {10**scale} + abs({denominator})) // (2 * abs({denominator})))"
    unscaled = (
        f"(sign({numerator}) * sign({denominator}) * {magnitude})::DECIMAL(30, 0)"
    )
    return f"({unscaled} * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def json_object_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to JSON, yielding null unless it is a JSON object."""
    return f"(CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END)"


def json_number_sql(expr: str, key: str) -> str:
    """Build SQL that extracts ``key`` from a JSON object, yielding null unless it is numeric."""
    value = f"json_extract({json_object_sql(expr)}, '$.{key}')"
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN {value}::DOUBLE END"


def top_n_sql(columns: str, source: str, order_by: str, limit: int) -> str:
    """Build a top-N query whose first column, ``place``, is the row number."""
    rank = f"row_number() OVER (ORDER BY {order_by})"
    return f"SELECT ({rank})::INT AS place, {columns} FROM {source} QUALIFY {rank} <= {limit}"


def trailing_window_sql(num_rows: int, time_col: str = "minute_ts") -> str:
    """Build a per-merchant window spec of ``num_rows`` rows, ending at the current row."""
    return (
        f"(PARTITION BY merchant_id ORDER BY {time_col} ROWS {num_rows - 1} PRECEDING)"
    )
