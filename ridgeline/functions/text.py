"""Text expressions: readable sizes, statement fingerprints, matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around a value, for ``btrim``.
SPACES = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_pretty(col: Column | str) -> Column:
    """Readable size in the database-server convention.

    Under 10,240 bytes the text is ``<n> bytes``. Otherwise ``v = bytes div 512``
    and, while ``v`` is at least 20,479 and a larger unit exists, ``v = v div 1024``,
    stepping kB -> MB -> GB -> TB. The shown number is ``(v + 1) div 2``, which
    halves ``v`` and rounds halves up.
    """
    b = _col(col).cast("decimal(38,0)")

    def step(v: Column) -> Column:
        return F.floor(v / F.lit(1024))

    v_kb = F.floor(b / F.lit(512))
    v_mb = step(v_kb)
    v_gb = step(v_mb)
    v_tb = step(v_gb)

    def shown(v: Column, unit: str) -> Column:
        return F.concat(F.floor((v + F.lit(1)) / F.lit(2)).cast("long").cast("string"), F.lit(" " + unit))

    limit = F.lit(20479)
    return (
        F.when(b.isNull(), F.lit(None).cast("string"))
        .when(b < F.lit(10240), F.concat(b.cast("long").cast("string"), F.lit(" bytes")))
        .when(v_kb < limit, shown(v_kb, "kB"))
        .when(v_mb < limit, shown(v_mb, "MB"))
        .when(v_gb < limit, shown(v_gb, "GB"))
        .otherwise(shown(v_tb, "TB"))
    )


# Pieces of a statement that do not change its shape.
BLOCK_COMMENT = r"(?s:/\*.*?\*/)"
STRING_LITERAL = r"'[^']*+(?:''[^']*+)*+'"  # possessive: long literals need no stack
NUMBER_LITERAL = r"(?<![A-Za-z0-9_])(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?![A-Za-z0-9_])"


def statement_fingerprint(col: Column | str) -> Column:
    """Normalized statement shape: comments removed, literals replaced by ``?``,
    lower-cased, white space collapsed, trimmed, trailing ``;`` dropped."""
    s = _col(col)
    # Whichever starts first wins: a literal may hold comment marks, and a comment
    # quotes. Both end in a mark here, which tells them apart in the next steps.
    s = F.regexp_replace(s, f"({STRING_LITERAL})|{BLOCK_COMMENT}", "$1\x01")
    s = F.regexp_replace(s, STRING_LITERAL + "\x01", "?")
    s = F.translate(s, "\x01", " ")
    s = F.regexp_replace(s, NUMBER_LITERAL, "?")
    s = F.lower(s)
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.trim(s)
    return F.regexp_replace(s, r"\s*;$", "")


def email_key(col: Column | str) -> Column:
    """Email compared without case and surrounding blanks."""
    return F.lower(F.trim(_col(col)))


def normalized(col: Column | str) -> Column:
    """A label compared without case and surrounding blanks (lower case)."""
    return F.lower(F.trim(_col(col)))


def is_completed(status: Column | str) -> Column:
    """Status ``completed``, ignoring case and surrounding blanks."""
    return F.coalesce(normalized(status) == F.lit("completed"), F.lit(False))
