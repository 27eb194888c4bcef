"""String comparison and CSV line splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def normalize_for_matching(column_name: str) -> Column:
    """Trim and lowercase a column for targeting comparisons. Empty strings become null so they never match."""
    return F.nullif(F.lower(F.trim(column_name)), F.lit(""))


def fold_case_and_accents(column_name: str) -> Column:
    """Apply a case- and accent-insensitive collation. Spaces remain significant."""
    return F.collate(column_name, "UNICODE_CI_AI")


def concat_key(key_columns: tuple[str, ...]) -> Column:
    """Concatenate key columns of any type into a comma-separated string."""
    return F.concat_ws(",", *(F.col(name).cast("string") for name in key_columns))


def split_unquoted(line: Column) -> Column:
    """Trim leading and trailing spaces and tabs from a line, then split on every comma."""
    # Trimming a character set is slow and tabs are rare, so use btrim only on lines that contain one.
    return F.split(
        F.when(line.contains("\t"), F.btrim(line, F.lit(" \t"))).otherwise(
            F.trim(line)
        ),
        ",",
    )


def split_quoted(line: Column) -> Column:
    """Split a line on commas outside double quotes. Quotes are preserved; see :func:`unquote`."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD}|[^,]*+),"), 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Malformed quoting is left unchanged."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.rlike(rf"^{_QUOTED_FIELD}\z"), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
