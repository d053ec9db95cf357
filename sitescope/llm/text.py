"""Column expressions on whole texts that several operators share; all run inside the JVM."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; a null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster and does the same where every character is one byte long.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def spaced_words(text: Column) -> Column:
    """Letters and digits, lower-cased, with one space before, between and after the words."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def word_array(spaced: Column) -> Column:
    return F.when(F.length(spaced) <= 2, F.array().cast("array<string>")).otherwise(F.split(F.trim(spaced), " "))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the session's checkpoint directory, which driver and executors share."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
