"""DuckDB equivalents of this package's column functions, used in the tests' reference SQL."""


def rounded_ratio_sql(numerator: str, denominator: str, digits: int = 0) -> str:
    """Return SQL for the exact ratio of two integers, rounded half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = (
        f"(abs({dividend}) * {2 * 10**digits} + abs({divisor})) // (2 * abs({divisor}))"
    )
    scaled_ratio = f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"
    return (
        f"({scaled_ratio}::DOUBLE / {10**digits})"
        if digits
        else f"{scaled_ratio}::BIGINT"
    )


def trim_spaces_sql(expr: str) -> str:
    """Return SQL that trims only spaces. DuckDB's default ``trim`` strips other whitespace too."""
    return f"trim({expr}, ' ')"


def blank_to_null_sql(expr: str) -> str:
    """Return SQL that trims a string and converts empty strings and the text ``null`` to null."""
    return f"if(lower({trim_spaces_sql(expr)}) IN ('', 'null'), NULL, {trim_spaces_sql(expr)})"


def leading_number_sql(expr: str) -> str:
    """Return SQL that extracts the leading signed decimal as a string, empty if there is none."""
    return rf"regexp_extract({expr}, '^ *([-+]?[0-9]*\.?[0-9]+)', 1)"


def parse_id_list_sql(expr: str) -> str:
    """Return SQL that parses a comma-separated ID list, keeping only entries of 1 to 18 digits."""
    entries = f"string_split(coalesce({expr}, ''), ',')"
    is_valid_id = f"regexp_full_match({trim_spaces_sql('entry')}, '[0-9]{{1,18}}')"
    return f"[TRY_CAST(entry AS BIGINT) FOR entry IN {entries} IF {is_valid_id}]"
