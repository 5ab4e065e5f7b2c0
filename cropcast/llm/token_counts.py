"""Count the tokens of documents, tokenising each distinct word only once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.support import read_table
from cropcast.session import ship_package

#: Spaces with the word after them, or a line feed with what follows it: no
#: token of a SentencePiece BPE model split by white space crosses these cuts.
PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")
KNOWN_PRE_TOKENS = 1_000_000
LONGEST_KNOWN = 64


class PreTokenCounts(dict):
    """Token count of each pre-token, asked of the library at its first use."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, piece: str) -> int:
        # The library puts a space before every text: it stands for the first
        # space of a word, and counts as one token before a line feed.
        if piece[0] == " ":
            count = len(self.library.encode(piece[1:])) if len(piece) > 1 else 1
        else:
            count = len(self.library.encode(piece)) - 1
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PRE_TOKENS:
                self.clear()
            self[piece] = count
        return count

    def of(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, PRE_TOKEN.findall(" " + text.replace("▁", " "))))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Number of tokens of every text, as the SentencePiece model gives them.

    Each text is cut into pre-tokens. A worker asks the library once for each
    distinct pre-token, keeps the counts in a table of at most
    KNOWN_PRE_TOKENS entries, looks up those of each document and sums them. No
    token ids are made and nothing is shuffled, so a lost task is just run again.

    Adds n_bytes, n_tokens and over_limit (more than `limit` tokens) to the
    columns of `docs`, without text; columns of these names are replaced. A
    null or empty text has no tokens, repeated rows are counted one by one.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    ship_package(docs.sparkSession)
    kept = docs.drop("text", "n_bytes", "n_tokens", "over_limit").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PreTokenCounts(model)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            tokens = [counts.of(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(kept))),
                 pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                names=[*kept, "n_bytes", "n_tokens", "over_limit"])

    wanted = docs.select(*kept, "text")
    schema = (wanted.drop("text").withColumns({"n_bytes": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long"),
                                               "over_limit": F.lit(False)}).schema)
    return wanted.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k piece model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
