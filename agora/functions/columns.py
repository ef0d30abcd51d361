"""Built-in column expressions; everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.schemas import INVALID_STATUSES

ColumnOrName = Column | str

#: A maximal run of Unicode letters and digits, or a maximal run of anything else.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_STARTS_WORD = r"^[\p{L}\p{N}]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '|', with '~' for NULL.

    Timestamps render as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when non-zero.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit("~")) for p in parts]
    return F.md5(texts[0] if len(texts) == 1 else F.concat_ws("|", *texts))


def key_text(*parts: ColumnOrName) -> Column:
    """Key columns as text joined by '|', in declared key order."""
    texts = [_col(p).cast("string") for p in parts]
    return texts[0] if len(texts) == 1 else F.concat_ws("|", *texts)


def date_key(ts: ColumnOrName) -> Column:
    """``yyyymmdd`` integer calendar key of a date or timestamp (NULL stays NULL)."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(ts: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_offset(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole calendar months from ``start`` to ``end`` (both month starts)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` comes first."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def is_valid_order(status: ColumnOrName = "order_status") -> Column:
    """Valid for sales reporting: status set and neither canceled nor unavailable.

    A NULL status is not valid (the predicate is NULL, which filters drop).
    """
    s = _col(status)
    return s.isNotNull() & ~s.isin(*INVALID_STATUSES)


def decimal_ratio(
    num: ColumnOrName, den: ColumnOrName, scale: int, precision: int = 10, num_scale: int = 2
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places; NULL when ``den`` is 0.

    Both sides are cast to narrow decimals first, so the quotient carries at least 14 exact
    places before rounding and the result does not depend on binary floating point.
    """
    n = _col(num).cast(DecimalType(24, num_scale))
    d = _col(den).cast(DecimalType(20, 0))
    return F.round(F.try_divide(n, d), scale).cast(DecimalType(precision, scale))


def percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 2, precision: int = 10) -> Column:
    """``100 * part / whole`` for counts, rounded half away from zero."""
    p = _col(part).cast(DecimalType(20, 0)) * F.lit(100)
    return F.round(F.try_divide(p, _col(whole).cast(DecimalType(20, 0))), scale).cast(
        DecimalType(precision, scale)
    )


def exact_mean(c: ColumnOrName, scale: int, precision: int = 22, input_scale: int = 2) -> Column:
    """Aggregate: exact mean of a decimal or integer column rounded half away from zero."""
    v = _col(c).cast(DecimalType(18, input_scale))
    n = F.count(v).cast(DecimalType(20, 0))
    return F.round(F.try_divide(F.sum(v), n), scale).cast(DecimalType(precision, scale))


def mean_double(c: ColumnOrName, input_scale: int = 2) -> Column:
    """Aggregate: mean as a double, from the exact decimal sum (NULL when empty)."""
    v = _col(c).cast(DecimalType(18, input_scale))
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def ratio_double(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 only; tabs, newlines and NBSP stay."""
    return F.trim(_col(c))


def text_or_null(c: ColumnOrName) -> Column:
    """Space-trimmed text, NULL when nothing is left."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first character of every run of letters and digits, lower the rest.

    Other characters (blanks, hyphens, apostrophes) are kept as they are, so
    ``sao jose-do x`` becomes ``Sao Jose-Do X`` and ``d'oeste`` becomes ``D'Oeste``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_WORD_OR_GAP), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_STARTS_WORD),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


def pad_zip(c: ColumnOrName) -> Column:
    """Zip prefix trimmed; 1-4 digits are left-padded with zeros to 5; empty becomes NULL.

    Longer or non-digit values are kept unchanged (``lpad`` would truncate them).
    """
    t = F.trim(_col(c))
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(t.rlike(r"^[0-9]{1,4}$"), F.lpad(t, 5, "0"))
        .otherwise(t)
    )


def half_up_sql(num: str, den: str, scale: int) -> str:
    """DuckDB SQL text: ``num / den`` rounded half away from zero to ``scale`` places,
    computed in integer arithmetic (for reference SQL over the same tables)."""
    q = (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"sign({num}) * sign({den}) * ((2 * {10 ** scale} * abs(({num})::HUGEINT) + abs(({den})::HUGEINT)) "
        f"// (2 * abs(({den})::HUGEINT))) END)::DECIMAL(38,0)"
    )
    return q if scale == 0 else f"({q} * {'0.' + '0' * (scale - 1) + '1'})"


def title_case_sql(c: str) -> str:
    """DuckDB SQL text of :func:`title_case` for reference SQL over the same tables."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '[\\pL\\pN]+|[^\\pL\\pN]+'), "
        f"lambda w: CASE WHEN regexp_matches(w, '^[\\pL\\pN]') THEN upper(substr(w, 1, 1)) || lower(substr(w, 2)) "
        f"ELSE w END), '')"
    )
