"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERCENT = T.DecimalType(5, 2)

#: Build states, in order of progress.
NOT_STARTED, IN_PROGRESS, COMPLETED = "not_started", "in_progress", "completed"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_paid(paid: Column | str, price: Column | str) -> Column:
    """Amount paid as a percent of the price, to two places, half up.

    Computed on decimals (10.05 of 1000 is 1.01); null when the price is 0.
    """
    ratio = _c(paid) / F.nullif(_c(price), F.lit(0).cast(T.DecimalType(15, 2)))
    return F.round(ratio * F.lit(100), 2).try_cast(PERCENT)


def payment_progress(paid: Column | str, price: Column | str) -> Column:
    """Like :func:`percent_paid` but 0.00 for a zero price or a missing contract."""
    return F.coalesce(percent_paid(paid, price), F.lit(0).cast(PERCENT))


def build_status(pct: Column | str) -> Column:
    """Status implied by a percent: 0 not started, 100 completed, otherwise in progress."""
    p = _c(pct)
    return (F.when(p == 0, F.lit(NOT_STARTED))
            .when(p == 100, F.lit(COMPLETED))
            .when(p.isNotNull(), F.lit(IN_PROGRESS)))


def capped_percent(total: Column | str) -> Column:
    """A summed percent capped at 100; no reports (null) is 0, never 100."""
    return F.least(F.coalesce(_c(total), F.lit(0)), F.lit(100)).cast(T.ShortType())


def number_or_zero(c: Column | str, dtype: T.DataType) -> Column:
    return F.coalesce(_c(c).cast(dtype), F.lit(0).cast(dtype))


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(_c(c), F.lit(""))


def like_pattern(term: str, literal: bool = False) -> str:
    """A LIKE pattern for "contains ``term``", escaped with a backslash.

    By default ``%`` and ``_`` in the term stay wildcards; with ``literal`` they
    match themselves. A backslash in the term always matches itself.
    """
    t = term.lower().replace("\\", "\\\\")
    if literal:
        t = t.replace("%", "\\%").replace("_", "\\_")
    return f"%{t}%"


def search_match(columns: list[Column | str], term: str | None, literal: bool = False) -> Column:
    """Case-insensitive substring match of ``term`` on any of ``columns``.

    Unicode lower case on both sides, no trimming. An absent or empty term
    matches every row.
    """
    if not term:
        return F.lit(True)
    pattern = like_pattern(term, literal)
    cond = None
    for c in columns:
        m = F.coalesce(F.lower(_c(c)).like(pattern), F.lit(False))
        cond = m if cond is None else (cond | m)
    return cond


def stable_uuid(*parts: Column | str) -> Column:
    """A version-4-shaped UUID derived from ``parts`` by SHA-256.

    The same parts give the same id on every run and under any partitioning.
    The version digit is 4 and the variant digit one of 8, 9, a or b.
    """
    h = F.sha2(F.concat_ws("\u001f", *[F.coalesce(_c(p).cast("string"), F.lit("\u0000"))
                                        for p in parts]), 256)
    variant = F.lower(F.conv((F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 8)
                             .cast("string"), 10, 16))
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3),
                    F.lit("-"), F.substring(h, 21, 12))


UUID_REGEX = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid(c: Column | str) -> Column:
    return F.coalesce(_c(c).rlike(UUID_REGEX), F.lit(False))


def nest_optional(key: Column | str, **fields: Column | str) -> Column:
    """A nested object that is null as a whole when ``key`` is null (an outer join missed),
    rather than an object of null fields."""
    return F.when(_c(key).isNotNull(), F.struct(*[_c(v).alias(k) for k, v in fields.items()]))
