"""Count tokens without keeping them.

Texts are cut into batches of about equal bytes. Within a batch every text is split at ASCII white
space, which the tokenizer drops and no token spans, so a text of any length becomes short pieces.
Only pieces that a worker has not met are encoded, all in one batch call, and only their lengths
are kept. Frequent words are thus encoded once per worker, not once per occurrence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from clusterlab.llm.texts import ids_and_text, slices, utf8

#: Distinct pieces whose lengths a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A tokenizer from a local file, or from a file that was added to the Spark context."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    The tokenizer must drop white space (each piece is encoded by itself), as tokenizers with
    end-of-word marks do. Strings of special tokens inside a text count as the tokenizer treats
    them by default. Null and empty texts have 0 bytes and 0 tokens; repeated rows are each
    counted; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(tokenizer_path)
        known: dict[bytes, int] = {}
        for batch in slices(batches):
            texts = utf8(batch)
            pieces = [text.split() for text in texts]
            new = list(set().union(*pieces).difference(known))
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set().union(*pieces))
            encoded = tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in new], add_special_tokens=False)
            known.update(zip(new, map(len, encoded), strict=True))
            n = np.array([sum(map(known.__getitem__, p)) for p in pieces], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(n), pa.array(n > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return ids_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
