"""Token counts of whole texts: only lengths leave the tokenizer, no ids.

Texts of one Arrow batch are encoded together in batches of about equal bytes.  A
long text is first cut between two words, where no tokenizer joins tokens, so that
the memory of a task doesn't grow with its longest text.  Where a vocabulary encodes
each word by itself, a task encodes a word once and remembers it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.packing import WordEncoder

BATCH_BYTES = 1 << 22
PIECE_LENGTH = 1 << 16

# A single space between two unaccented letters: normal forms, contractions and
# runs of white space can't reach across it.
BETWEEN_WORDS = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")


def cut_text(text: str, length: int = PIECE_LENGTH, keep_spaces: bool = True) -> Iterator[str]:
    """Pieces of at least ``length`` characters; the space at a cut starts the next piece or goes."""
    start = 0
    while len(text) - start > length and (space := BETWEEN_WORDS.search(text, start + length)):
        yield text[start:space.start()]
        start = space.start() if keep_spaces else space.end()
    yield text[start:]


def adds_spaces(path: str) -> bool:
    """Whether the vocabulary's library puts a space before each text itself."""
    return path.endswith(".model")


def load_counter(path: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """Function from texts to their numbers of tokens, for a ``.json`` or ``.model`` vocabulary."""
    if adds_spaces(path):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    encoder = WordEncoder(content.decode())
    encoder.tokenizer.no_truncation()
    encoder.tokenizer.no_padding()
    if encoder.splits_words():
        return lambda texts: encoder.encode(pa.array(texts, pa.string()))[1].tolist()
    return lambda texts: [len(e) for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_texts(texts: list[str | None], count: Callable[[list[str]], list[int]],
                keep_spaces: bool = True, batch_bytes: int = BATCH_BYTES,
                piece_length: int = PIECE_LENGTH) -> np.ndarray:
    """Tokens of each text, encoded in batches that hold about ``batch_bytes``."""
    totals = np.zeros(len(texts), np.int64)
    rows: list[int] = []
    pieces: list[str] = []
    size = 0

    def flush() -> None:
        nonlocal size
        np.add.at(totals, rows, count(pieces))
        rows.clear()
        pieces.clear()
        size = 0

    for row, text in enumerate(texts):
        for piece in cut_text(text or "", piece_length, keep_spaces):
            rows.append(row)
            pieces.append(piece)
            size += len(piece.encode("utf-8", "surrogatepass"))
            if size >= batch_bytes:
                flush()
    if pieces:
        flush()
    return totals


def token_count(text: str | Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text column, without begin, end or padding.

    ``tokenizer_file`` is a ``.json`` vocabulary of tokenizers or a ``.model`` of
    sentencepiece.  Text that spells a special token is handled as the vocabulary
    says.  Null and empty texts have no tokens of their own: 0 for most
    vocabularies.  Every row is counted, repeated ones as well, and no other column
    is touched.  The vocabulary must not join tokens across a space between letters.
    """
    with open(tokenizer_file, "rb") as file:
        content = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter(tokenizer_file, content.value)
        for batch in batches:
            yield pa.array(count_texts(batch.to_pylist(), count, not adds_spaces(tokenizer_file)))

    return count_tokens(text)
