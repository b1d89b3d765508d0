"""Token counts by byte-pair merging, without producing token ids.

A word starts as its bytes. A heap holds the adjacent pairs by merge rank and a linked list
holds the symbols; the lowest pair is popped and merged until none is left. The count is
the number of initial symbols less the number of merges. Counts of words are remembered per
worker, so a word's merges are done once.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.common import table
from stockroom.llm.token_ids import Memo, PieceCutter, byte_symbols, tokenizer_definition

def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges, lowest rank first and leftmost among equals."""
    size = len(symbols)
    after = [*range(1, size), -1]
    before = [*range(-1, size - 1)]
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        merges += 1
        after[i] = k = after[j]
        if k >= 0:
            before[k] = i
            new = (symbols[i], symbols[k])
            if (rank := ranks.get(new)) is not None:
                heapq.heappush(heap, (rank, i, new))
        if (h := before[i]) >= 0:
            new = (symbols[h], symbols[i])
            if (rank := ranks.get(new)) is not None:
                heapq.heappush(heap, (rank, h, new))
    return size - merges


@functools.lru_cache(maxsize=2)
def counter(definition: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens under a byte-pair tokenizer file."""
    config = json.loads(definition)
    cut, symbol = PieceCutter(config), byte_symbols()
    ranks = {tuple(pair): rank for rank, pair in enumerate(config["model"]["merges"])}
    suffix = config["model"].get("end_of_word_suffix") or ""

    def count_word(word: str) -> int:
        symbols = [symbol[b] for b in word.encode()]
        symbols[-1] += suffix
        return merged_count(symbols, ranks)

    words = Memo(count_word)
    values = cut.over_pieces(Memo(lambda piece: sum(1 if special else words[word] for word, special in cut(piece))))
    return lambda text: sum(values(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, bytes, tokens and whether they exceed ``limit``.

    A null or empty text has no tokens; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens_of = counter(definition.value)
        for batch in batches:
            texts = [text or "" for text in batch.iloc[:, 1]]
            tokens = [tokens_of(text) for text in texts]
            yield pd.DataFrame({id_col: batch.iloc[:, 0], "n_bytes": [len(t.encode()) for t in texts],
                                "n_tokens": tokens, "over_limit": [n > limit for n in tokens]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(
        count, f"{id_col} {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every whole text of ``documents``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, source_dir, "documents"), path)
