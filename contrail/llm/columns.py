"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import fresh_folder

_ASCII_SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def alphanumeric_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased.

    Non-ASCII capitals stay as they are. Null text has no words.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _ASCII_SEPARATORS,
                        string.ascii_lowercase + " " * len(_ASCII_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def space_separated_words(text: Column) -> Column:
    """Words between ASCII white space (space, tab, line feed, vertical tab, form feed, return)."""
    one_line = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    rare = "\t\x0b\x0c\r"
    plain = F.when(text.rlike(f"[{rare}]"), F.translate(one_line, rare, " " * len(rare))).otherwise(one_line)
    return F.array_remove(F.split(plain, " "), "")


def persisted(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Later steps then start from files that survive lost executors, and the work
    above is done once however often the result is used.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def packed(df: DataFrame, columns: list[str] | None) -> Column:
    """The named columns (default: all) as one struct, so their names cannot clash with results."""
    return F.struct(*[df[name] for name in (df.columns if columns is None else columns)])


def bounded_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` after limiting what Spark hands to Python at once, as whole texts can be long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return df
