"""Common Log Format lines parsed into host, wall-clock time and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions.fields import wall_clock

# host, anything, [dd/MMM/yyyy:HH:mm:ss +hhmm], "request", status, size (digits or -)
LOG_PATTERN = (r'(?s)^(\S+) .*\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})'
               r' [+-][0-9]{4}\] "(.*)" ([0-9]{3}) ([0-9]+|-)\r?\z')
# English three-letter month abbreviations in calendar order.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

PARSED_COLUMNS = ["host", "ts", "status"]
REQUEST_COLUMNS = ["request", "size"]
# Marks a line rewritten by the pattern; the control character never starts a log line.
_MARK = "\u0001"


def parse_access_log(lines: DataFrame, line_col: str = "line", requests: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse log lines; returns ``(parsed, rejects)``.

    ``parsed`` has ``host`` as written, ``ts`` the written wall-clock time as
    ``timestamp_ntz`` (the zone offset is discarded, not applied) and
    ``status``. Lines that do not match, name an unknown month or an impossible
    date-time go unchanged to ``rejects``. With ``requests``, ``parsed`` also has
    the quoted ``request`` and the ``size`` as written.

    The pattern is evaluated once per line: ``regexp_replace`` rewrites a
    matching line into ``<mark>day|mon|year|hh|mm|ss|status|host`` (host last,
    so a ``|`` inside it survives the split), and a line that does not match
    comes back unchanged. Size and request follow the host, which has no spaces.
    """
    # explode(array(x)) evaluates the rewrite once per line: the optimizer cannot
    # copy a generator's expression into the filters and projections above it.
    rewritten = lines.select(F.col(line_col).alias("_line"), F.explode(F.array(
        F.regexp_replace(F.col(line_col), LOG_PATTERN, _MARK + "$2|$3|$4|$5|$6|$7|$9|$1" + (" $10 $8" if requests else "")))).alias("_record"))
    line, record = F.col("_line"), F.col("_record")
    matched = line.isNotNull() & (record != line) & record.startswith(_MARK)
    fields = F.split(F.substring(record, 2, 1 << 30), r"\|", 8)

    def part(i: int) -> Column:
        return fields.getItem(i)

    month_at = F.instr(F.lit(MONTHS), part(1))
    month = F.when((month_at > 0) & (month_at % 3 == 1), F.floor((month_at + 2) / 3).cast("int"))
    ts = F.when(matched, wall_clock(part(2).cast("int"), month, part(0).cast("int"),
                                    part(3).cast("int"), part(4).cast("int"), part(5).cast("int")))
    rest = F.split(part(7), " ", 3) if requests else F.array(part(7))
    decoded = rewritten.select("_line", F.when(matched, rest.getItem(0)).alias("host"), ts.alias("ts"),
                               F.when(matched, part(6).cast("int")).alias("status"),
                               *[rest.getItem(i).alias(c) for i, c in ((2, "request"), (1, "size")) if requests])
    parsed = decoded.where(F.col("ts").isNotNull()).select(*PARSED_COLUMNS, *(REQUEST_COLUMNS if requests else []))
    rejects = decoded.where(F.col("ts").isNull()).select(F.col("_line").alias("line"))
    return parsed, rejects


def is_ipv4(col: Column) -> Column:
    """Exactly four groups of one to three ASCII digits joined by literal dots."""
    return col.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$")
