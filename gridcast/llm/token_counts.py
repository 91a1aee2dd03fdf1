"""Token counts of texts, exact for a byte-level BPE tokenizer, mostly without merging.

Which vocabulary strings encode alone as one token is proved once with the
tokenizer. Chunks of text that are such strings count 1 at once; only the
rest is merged, once for each distinct chunk a task meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.llm.batches import add_columns
from gridcast.llm.token_pieces import ChunkCache, whole_tokens


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer_file`` is read where this function is called; its content,
    a fixed few megabytes, is broadcast. Null and empty texts count 0. Other
    columns and repeated rows pass through; columns of the two new names are
    replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def make():
        cache = ChunkCache(*shared.value, found=len)

        def count(texts):
            return [[len(t) for t in texts.to_pylist()],
                    [sum(cache.values_of(t.decode("utf-8", "replace"))) for t in texts.to_pylist()]]

        return count

    return add_columns(docs, "n_bytes long, n_tokens long", text, make)
