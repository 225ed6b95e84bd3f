"""Rendering numbers and instants as the original records print them.

``double_text`` gives the shortest decimal that reads back as the same double,
laid out like ``java.lang.Double.toString``: plain with at least one fraction
digit when ``1e-3 <= |x| < 1e7`` (``150.0``, ``150.25``), otherwise scientific
(``1.5E7``, ``1.0E-4``), and the words ``NaN``, ``Infinity``, ``-Infinity``.
Spark's own text of a double has that layout but is not always the shortest.
At most one decimal of 15 or fewer digits lies within half an ulp of a double,
so a text that short is right.  Otherwise the value is formatted with 15, 16 and
17 significant digits and the first that reads back exactly is kept.

``instant_text`` renders a UTC timestamp as ``yyyy-MM-ddTHH:mm:ss`` followed by
a 3- or 6-digit fraction only when it is non-zero, then ``Z``.  The session
time zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shortest_scientific(ax: Column) -> Column:
    """Shortest of three scientific forms that reads back as the positive number ``ax``."""
    forms = F.array(*(F.format_string(f"%.{n}e", ax) for n in (14, 15, 16)))
    return F.filter(forms, lambda t: t.cast("double") == ax)[0]


def _laid_out(scientific: Column) -> Column:
    """``d.ddde+xx`` without trailing zeros, plain for exponents -3 to 6."""
    exp = F.substring_index(scientific, "e", -1).cast("int")
    digits = F.rtrim(F.replace(F.substring_index(scientific, "e", 1), F.lit("."), F.lit("")), F.lit("0"))
    whole = F.when(exp.between(-3, -1), F.lit(0)).when(exp.between(0, 6), exp + 1).otherwise(F.lit(1))
    padded = F.when(exp.between(-3, -1), F.concat(F.repeat(F.lit("0"), -exp - 1), digits)).otherwise(
        F.rpad(digits, F.greatest(F.length(digits), whole + 1), F.lit("0")))
    head = F.when(whole == 0, F.lit("0")).otherwise(F.substr(padded, F.lit(1), whole))
    tail = F.when(exp.between(-3, 6), F.lit("")).otherwise(F.concat(F.lit("E"), exp.cast("string")))
    return F.concat(head, F.lit("."), F.substr(padded, whole + 1), tail)


def double_text(x: Column) -> Column:
    """Shortest round-trip text of a double in the JVM's layout (see module doc)."""
    own = x.cast("string")
    # a function of an array element is computed once for each value it is given
    long_text = F.transform(F.array(_shortest_scientific(F.abs(x))), _laid_out)[0]
    short = (F.length(own) <= 16) | F.isnan(x) | (x == 0)
    return F.when(short, own).otherwise(F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), long_text))


def instant_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.SSS|.SSSSSS]Z`` of a timestamp (UTC session)."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = (F.when(micros == 0, F.lit(""))
            .when(F.pmod(micros, F.lit(1000)) == 0,
                  F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.concat(base, frac, F.lit("Z"))


#: Timestamp layout used in JSON tick payloads: RFC 3339, UTC, microseconds.
PAYLOAD_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
