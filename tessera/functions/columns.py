"""Column expressions shared by the operators and jobs.

All are built from Spark's own functions so that they stay inside whole-stage code
generation; none runs Python per row. Parsers use the ``try_`` family so that ANSI mode
turns bad input into null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a spreadsheet writes in place of a failed formula.
SHEET_ERROR_TOKENS = ["#N/A", "#VALUE!", "#REF!", "#DIV/0!", "#NAME?", "#NULL!", "#NUM!"]

# A plain or exponent-notation decimal number, nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(name: str | Column) -> Column:
    """A column reference that tolerates dots, spaces and other awkward characters."""
    if isinstance(name, Column):
        return name
    return F.col("`" + name.replace("`", "``") + "`")


def norm_key(c: str | Column) -> Column:
    """Lookup key form: upper case with surrounding spaces removed; null stays null."""
    return F.upper(F.trim(col(c)))


def clean_text(c: str | Column, strip_control: bool = True, null_as_empty: bool = False,
               upper: bool = False) -> Column:
    """Remove control characters, trim surrounding white space, optionally upper-case."""
    out = col(c)
    if strip_control:
        out = F.regexp_replace(out, r"\p{Cc}", "")
    out = F.regexp_replace(out, r"(?U)^\s+|\s+$", "")
    if upper:
        out = F.upper(out)
    if null_as_empty:
        out = F.coalesce(out, F.lit(""))
    return out


def cleanse_string(c: str | Column) -> Column:
    """Table cleansing of text: null to '', trim, delete tab/CR/LF, collapse spaces, upper."""
    out = F.trim(F.coalesce(col(c), F.lit("")))
    out = F.regexp_replace(out, "[\t\r\n]", "")
    out = F.regexp_replace(out, "[ \t\n\x0b\f\r]+", " ")
    return F.upper(out)


def strip_to_null(c: str | Column, token: str = "'") -> Column:
    """Remove every ``token`` and trim; an empty result becomes null."""
    return F.nullif(F.trim(F.replace(col(c), F.lit(token), F.lit(""))), F.lit(""))


def compose_key(parts: Sequence[str | Column], sep: str = "") -> Column:
    """Concatenate parts with a separator; any null part gives null (unlike concat_ws)."""
    items: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            items.append(F.lit(sep))
        items.append(col(p) if isinstance(p, str) else p)
    return F.concat(*items)


def decode_values(c: str | Column, mapping: dict, default=None, keep_unmatched: bool = False) -> Column:
    """Map values through a small dictionary; unmatched give ``default`` or stay unchanged."""
    src = col(c)
    out = None
    for key, value in mapping.items():
        out = (F.when(src == F.lit(key), F.lit(value)) if out is None
               else out.when(src == F.lit(key), F.lit(value)))
    fallback = src if keep_unmatched else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """The first rule whose condition holds sets the label; unknown conditions count as false."""
    out = None
    for cond, label in rules:
        lab = label if isinstance(label, Column) else F.lit(label)
        out = F.when(cond, lab) if out is None else out.when(cond, lab)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if out is None else out.otherwise(dflt)


def band(c: str | Column, bounds: Sequence[float], labels: Sequence[str], default: str | None,
         strict: bool = True, descending: bool = True) -> Column:
    """Numeric ranges to labels, tested in order.

    With ``descending`` the bounds run from high to low and a value strictly above (or at,
    when not strict) a bound takes its label. Otherwise bounds run low to high and a value
    below (or at) a bound takes its label. Null values get ``default``.
    """
    src = col(c)
    rules = []
    for bound, label in zip(bounds, labels):
        if descending:
            cond = src > F.lit(bound) if strict else src >= F.lit(bound)
        else:
            cond = src < F.lit(bound) if strict else src <= F.lit(bound)
        rules.append((cond, label))
    return classify(rules, default)


def parse_number(c: str | Column) -> Column:
    """Text to double for plain or exponent notation after trimming; anything else is null."""
    t = F.trim(col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def safe_number(c: str | Column, on_error: float | None = 0.0) -> Column:
    """``try Number.From otherwise x``: a bad value gives ``on_error``; null stays null."""
    src = col(c)
    cleaned = F.regexp_replace(F.trim(src.cast("string")), ",", "")
    parsed = F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))
    return F.when(src.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(parsed, F.lit(on_error).cast("double")))


def parse_money(c: str | Column) -> Column:
    """Strip '$', commas and spaces; null or empty is 0; other junk is null."""
    stripped = F.translate(F.coalesce(col(c).cast("string"), F.lit("")), "$, ", "")
    return F.when(stripped == "", F.lit(0.0)).otherwise(
        F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double")))


def parse_duration_days(c: str | Column) -> Column:
    """'84 days?' → 84 and '1 day' → 1 by deleting 'days', 'day' and '?'; other text is null."""
    t = F.regexp_replace(F.coalesce(col(c), F.lit("")), r"^\s+|\s+$", "")
    for token in ("days", "day", "?"):
        t = F.replace(t, F.lit(token), F.lit(""))
    return parse_number(t)


def parse_date(c: str | Column, formats: Sequence[str] = ("yyyyMMdd", "yyyy-MM-dd")) -> Column:
    """The first format that parses the whole text; impossible dates and junk give null.

    Each format is guarded by a digit-shape pattern so that lenient parsing never accepts
    a partial match.
    """
    src = col(c)
    guards = {
        "yyyyMMdd": r"^[0-9]{8}$",
        "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
        "MM/dd/yy": r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$",
        "M/dd/yy": r"^[0-9]{1,2}/[0-9]{2}/[0-9]{2}$",
        "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
        "M/d/yy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$",
        "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    }
    options = []
    for fmt in formats:
        guard = guards.get(fmt)
        parsed = F.try_to_date(src, fmt)
        options.append(F.when(src.rlike(guard), parsed) if guard else parsed)
    return F.coalesce(*options)


def parse_schedule_date(c: str | Column) -> Column:
    """Project-plan dates such as 'Thu 12/04/25': drop the weekday, treat NA/N/A/'' as null."""
    t = F.trim(F.regexp_replace(col(c), r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\s+", ""))
    t = F.when(t.isin("", "NA", "N/A"), F.lit(None)).otherwise(t)
    return F.coalesce(parse_date(t, ("MM/dd/yy", "M/dd/yy", "MM/dd/yyyy", "M/d/yy", "M/d/yyyy",
                                     "yyyy-MM-dd")), F.try_to_date(t))


def date_key(c: str | Column) -> Column:
    """yyyymmdd integer key of a date; null stays null."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def fiscal_year(c: str | Column, start_month: int = 7) -> Column:
    """Fiscal year named for the calendar year in which it ends."""
    d = col(c)
    return F.when(F.month(d) >= start_month, F.year(d) + 1).otherwise(F.year(d)).cast("int")


def fiscal_label(fy: Column) -> Column:
    """'FY' followed by the last two digits of the fiscal year."""
    return F.concat(F.lit("FY"), F.lpad((fy % 100).cast("string"), 2, "0"))


def week_start(c: str | Column) -> Column:
    """Monday on or before the date."""
    return F.date_sub(col(c), F.weekday(col(c)))


def week_of_year(c: str | Column) -> Column:
    """Week number with Monday starts where week 1 holds 1 January (not ISO)."""
    d = col(c)
    return (F.floor((F.dayofyear(d) - 1 + F.weekday(F.trunc(d, "year"))) / 7) + 1).cast("int")


def due_horizon(days: Column) -> Column:
    """Days until due → Overdue / Next 30 / Next 60 / Next 90 / Beyond 90 Days; null stays null."""
    return (F.when(days.isNull(), F.lit(None).cast("string"))
            .when(days < 0, "Overdue")
            .when(days <= 30, "Next 30 Days")
            .when(days <= 60, "Next 60 Days")
            .when(days <= 90, "Next 90 Days")
            .otherwise("Beyond 90 Days"))


def usable(c: str | Column, sentinel: int = -1) -> Column:
    """Not null and not the 'unknown' sentinel (also its text form)."""
    src = col(c)
    return src.isNotNull() & (src.cast("string") != F.lit(str(sentinel)))


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """Rounded percentage, null when the denominator is 0."""
    return F.round(F.try_divide(num.cast("double") * 100.0, den.cast("double")), digits)


def first_non_null(*cols: str | Column) -> Column:
    """Fallback chain: the first non-null of the given columns."""
    return F.coalesce(*[col(c) for c in cols])


def default_term_dates(invoice: str | Column, start: str | Column, end: str | Column,
                       months: int = 12) -> tuple[Column, Column]:
    """A missing start takes the invoice date; a missing end takes the invoice date plus
    ``months`` (29 February plus a year is 28 February)."""
    inv = col(invoice)
    return F.coalesce(col(start), inv), F.coalesce(col(end), F.add_months(inv, months))


def calendar_parts(d: str | Column) -> dict[str, Column]:
    """Year, month, month name, 'Qn' quarter, yyyymmdd key and yyyymm sort key of a date."""
    c = col(d)
    return {"Year": F.year(c), "Month": F.month(c), "MonthName": F.date_format(c, "MMMM"),
            "Quarter": F.concat(F.lit("Q"), F.quarter(c).cast("string")), "DateKey": date_key(c),
            "YearMonthSort": F.year(c) * 100 + F.month(c)}


def to_date_flags(d: str | Column, as_of: str, fiscal_start_month: int = 7) -> dict[str, Column]:
    """Week-to-date and fiscal-year-to-date flags relative to ``as_of`` (both ends included)."""
    c, today = col(d), F.lit(as_of).cast("date")
    fy_start = F.make_date(F.when(F.month(today) >= fiscal_start_month, F.year(today)).otherwise(F.year(today) - 1),
                           F.lit(fiscal_start_month), F.lit(1))
    return {"IsWTD": (c >= week_start(today)) & (c <= today), "IsYTD": (c >= fy_start) & (c <= today)}


def elapsed_days(start: str | Column, end: str | Column, is_open: Column | None = None,
                 as_of: str | None = None) -> Column:
    """Days from start to end; while open and without an end, to ``as_of``; else null."""
    s, e = col(start), col(end)
    out = F.when(e.isNotNull(), F.datediff(e, s))
    if is_open is not None and as_of is not None:
        out = out.when(is_open, F.datediff(F.lit(as_of).cast("date"), s))
    return out
