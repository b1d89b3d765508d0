"""Shared steps: reading tables, names of columns, anchor automata."""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def automaton(words: Iterable[str]) -> ahocorasick.Automaton:
    """Aho-Corasick automaton whose hits carry the word that was found."""
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(word, word)
    found.make_automaton()
    return found
