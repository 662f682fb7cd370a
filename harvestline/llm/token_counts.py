"""Token counts per document, huge documents encoded in overlapping chunks."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from harvestline.llm.encoding import WordEncoder, tokenizer_json, worker_encoder
from harvestline.llm.texts import per_text

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def _is_stable(text: str, at: int) -> bool:
    """Whether a cut at ``at`` starts a white space run.

    A word never reaches past the white space after it, and what precedes the
    run does not change how the run and the text after it are cut.
    """
    return text[at].isspace() and not text[at - 1].isspace()


def splice_count(encoder: WordEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded in chunks that overlap by ``overlap`` characters.

    Neighbouring chunks are joined at a position in their overlap where both
    encodings end a token and a white space run starts, and agree on the tokens
    from there to the run's next word. Without such a position the overlap
    doubles; once it reaches back to the start, the text is encoded in one piece.
    """
    def encoded(begin: int, end: int) -> list[tuple[int, int]]:
        found = encoder.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return [(begin + a, begin + b) for a, b in found]

    end, tokens = chunk, encoded(0, chunk)
    total, done, width = 0, 0, overlap
    while end < len(text):
        begin = max(0, end - width)
        if begin == 0:
            return len(encoder.whole([text])[0])
        following = encoded(begin, end + chunk)
        left = {a: n for n, (a, _) in reversed(list(enumerate(tokens))) if a > begin and n >= done}
        right = {a: n for n, (a, _) in reversed(list(enumerate(following))) if a < end}
        for at in sorted(left.keys() & right.keys()):
            ahead = tokens[left[at]:left[at] + 3]
            if len(ahead) == 3 and ahead[-1][1] < end and _is_stable(text, at):
                if ahead == following[right[at]:right[at] + 3]:
                    total += left[at] - done
                    tokens, done = following, right[at]
                    end, width = end + chunk, overlap
                    break
        else:
            width *= 2
    return total + len(tokens) - done


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The columns ``keep``, ``n_bytes, n_tokens, over_limit`` for every row of ``docs`` (with ``text``).

    Counts are those of the ``tokenizers`` library for the file at
    ``tokenizer_path``, without added begin or end tokens. A NULL text counts
    as empty; repeated rows and NULL ids keep a row each; an empty table gives
    an empty result. ``over_limit`` says whether a text has more than
    ``limit`` tokens.
    """
    definition = tokenizer_json(docs.sparkSession, tokenizer_path)

    def prepare():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(definition.value)

        def count(rows: pa.RecordBatch) -> dict:
            texts = rows.column("text").to_pylist()
            counts = encoder.count([t if len(t) <= chunk else "" for t in texts])
            for i, text in enumerate(texts):
                if len(text) > chunk:
                    counts[i] = splice_count(encoder, text, chunk, overlap)
            return {
                "n_bytes": pc.binary_length(rows.column("text")).cast(pa.int64()),
                "n_tokens": counts,
                "over_limit": counts > limit,
            }

        return count

    return per_text(docs, "n_bytes bigint, n_tokens bigint, over_limit boolean", prepare, keep)
