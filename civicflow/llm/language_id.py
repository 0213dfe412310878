"""Tell a text's language by which language's sample text helps most to compress it.

Each language gets a zstandard raw-content dictionary: pieces of its texts, joined.
A text is compressed with every dictionary, and the smallest result names its
language. Where the runner-up is hardly larger, the answer is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import map_batches, texts_of

UNDETERMINED = "und"
LEVEL = 6
#: Texts are compressed in blocks of this size, so that every part is held against the dictionaries, not its own past.
BLOCK_BYTES = 4096
#: Blanks behind each block. Without them zstandard would store very short texts as they are, all equally long.
PADDING = b" " * 64
#: ASCII characters other than letters count as blanks; bytes of all other characters stay.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters_of(text: str) -> bytes:
    """Lower-case words of the text, without digits and ASCII marks."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def fit(docs: DataFrame, pieces: int = 1000, piece_chars: int = 100) -> dict[str, bytes]:
    """A dictionary for every value of ``lang``, from documents with ``text`` and ``lang``.

    A language's texts are dealt by hash to ``pieces`` slots, and each slot takes
    ``piece_chars`` characters from somewhere in its text of smallest hash. So a
    dictionary is at most ``pieces * piece_chars`` characters long however many texts there
    are, and a repeated text counts once. Null languages, null and empty texts teach nothing.
    """
    text_hash = F.xxhash64("text")
    start = F.pmod(F.shiftright(text_hash, 16), F.greatest(F.char_length("text") - piece_chars, F.lit(1))) + 1
    piece = F.substring(F.col("text"), start.cast("int"), F.lit(piece_chars))
    chosen = docs.where("lang IS NOT NULL AND text <> ''").groupBy("lang", F.pmod(text_hash, F.lit(pieces)).alias("slot")).agg(
        F.min_by(piece, text_hash).alias("piece"))
    samples: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "slot").collect():
        samples.setdefault(row.lang, []).append(letters_of(row.piece))
    return {lang: b" ".join(parts) for lang, parts in samples.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02) -> DataFrame:
    """``doc_id`` with ``language``, ``margin`` and ``accepted`` for every row of ``docs``.

    ``margin`` is the share by which the best result is smaller than the second best (1
    if only one language is known), ``accepted`` says that it is at least ``min_margin``.
    Equal results go to the first language by name. Null texts, texts without a letter
    and, with no dictionaries, all texts are ``und`` with margin 0, not accepted. Repeated
    rows are judged each; other columns are ignored.
    """
    def start():
        compressors = {lang: zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
            words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for lang, words in sorted(dictionaries.items())}

        def judge(text: str) -> tuple[str, float]:
            if not compressors or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            words = letters_of(text)
            blocks = [words[i:i + BLOCK_BYTES] + PADDING for i in range(0, len(words), BLOCK_BYTES)]
            sizes = {lang: sum(len(c.compress(block)) for block in blocks) for lang, c in compressors.items()}
            best, *others = sorted(sizes, key=sizes.get)
            return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0

        def work(batch: pa.RecordBatch) -> Iterable[dict]:
            language, margin = zip(*map(judge, texts_of(batch)))
            yield {"doc_id": batch["doc_id"], "language": language, "margin": margin,
                   "accepted": [m > 0 and m >= min_margin for m in margin]}
        return work

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), start,
                       f"doc_id {doc_id}, language string, margin double, accepted boolean")
