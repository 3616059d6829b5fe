"""SQL fragments shared by the reference queries of the jobs.

The reference queries restate, in plain SQL over the stored tables, what a
job returns; tests run them in an embedded SQL engine and compare.  These
fragments keep the parsing rules identical across them.
"""

# A decimal literal with optional underscores between digits (see
# ``ctrkit.functions.cleaning.DECIMAL_PATTERN``).
DECIMAL_RE = r"[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?"
SPECIAL_RE = r"(?i)[+-]?(nan|inf|infinity)"


def trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def parse_float(col: str, finite_only: bool = False, typ: str = "FLOAT") -> str:
    """Text to a number as Python's float() reads it, else NULL."""
    t = trimmed(col)
    special = "" if finite_only else (
        f" WHEN regexp_full_match({t}, '{SPECIAL_RE}') THEN CAST({t} AS {typ})")
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
            f"THEN CAST(replace({t}, '_', '') AS {typ}){special} END)")


def coerce_float(col: str) -> str:
    return f"coalesce({parse_float(col)}, CAST(-1.0 AS FLOAT))"


def fill(col: str) -> str:
    return f"coalesce(nullif({col}, ''), '_')"


PARTITION_DAY = ("make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), "
                 "CAST(day AS INTEGER))")


def ymd(col: str) -> str:
    return f"try_strptime({col}, '%Y%m%d')::DATE"
