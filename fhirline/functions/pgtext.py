"""Values as Postgres prints them: arrays, composite values and lines that COPY reads.

See "Array Input and Output Syntax", "Composite Type Input and Output Syntax" and "COPY, Text Format" in
the Postgres manual.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_FIELD = r"\N"
# Characters that COPY writes as a backslash and a letter.
_ESCAPES = {"\\": r"\\", "\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\v": r"\v"}


def boolean_text(value: Column) -> Column:
    return F.when(value, "t").when(~value, "f")


def array_text(elements: Column) -> Column:
    """An array of texts, as {a,"b c",NULL}; null for a null array."""
    def element(e: Column) -> Column:
        plain = (e != "") & (F.lower(e) != "null") & ~e.rlike(r'[{},"\\\s]')
        quoted = F.concat(F.lit('"'), F.regexp_replace(e, r'(["\\])', r"\\$1"), F.lit('"'))
        return F.when(e.isNull(), "NULL").when(plain, e).otherwise(quoted)

    return F.concat(F.lit("{"), F.array_join(F.transform(elements, element), ","), F.lit("}"))


def record_text(value: Column, *fields: Column) -> Column:
    """A composite value with these fields as texts, as (a,"b c",); null where `value` is null."""
    def field(f: Column) -> Column:
        plain = (f != "") & ~f.rlike(r'[(),"\\\s]')
        quoted = F.concat(F.lit('"'), F.regexp_replace(f, r'(["\\])', "$1$1"), F.lit('"'))
        return F.when(f.isNull(), "").when(plain, f).otherwise(quoted)

    joined = F.array_join(F.transform(F.array(*fields), field), ",")
    return F.when(value.isNotNull(), F.concat(F.lit("("), joined, F.lit(")")))


def concept_text(concept: Column) -> Column:
    """A codeable concept: (coding (system, version, code, display, userSelected)[], text)."""
    codings = F.transform(concept["coding"], lambda c: record_text(
        c, c["system"], c["version"], c["code"], c["display"], boolean_text(c["userSelected"])))
    return record_text(concept, array_text(codings), concept["text"])


def period_text(period: Column) -> Column:
    """A period of two dates."""
    return record_text(period, period["start"].cast("string"), period["end"].cast("string"))


def copy_line(*fields: Column) -> Column:
    """One line of COPY's text format, without its end."""
    def escaped(text: Column) -> Column:
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
        return F.coalesce(text, F.lit(NULL_FIELD))

    return F.array_join(F.transform(F.array(*fields), escaped), "\t")
