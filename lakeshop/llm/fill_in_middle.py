"""Fill-in-the-middle training texts: a text's middle is moved to its end, behind sentinels.

``rearrange`` cuts a text at two places into prefix, middle and suffix and gives it one of three
forms: ``psm`` (``<P>prefix<S>suffix<M>middle``), ``spm`` (``<S>suffix<P>prefix<M>middle``) or
``plain`` (unchanged). ``restore`` rebuilds the text from output and form alone.

Both work on one buffer per text: sentinels are inserted at the cuts, then neighbouring blocks
change places by three reversals. Restoring rotates the blocks back and takes the sentinels out.

Cuts and form come from a hash of the document's id, so reruns agree:

* null or empty text: plain, and the text is empty; so is a text that holds a sentinel: plain;
* null id: treated as an id without digits; repeated rows: each gets the same result;
* a very long text takes about nine times its own size in memory, if it isn't plain ASCII.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop.llm.columns import free_name

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
WIDTH = 3  # bytes of a sentinel


def exchange(text: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:middle`` and ``middle:end`` within ``text``."""
    data = np.frombuffer(text, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearranged(text: bytearray, key: str, plain_percent: int, spm_percent: int) -> tuple:
    """Form, code points, and those of prefix and middle (None if plain); changes ``text``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    # Every code point starts with the one byte that isn't a continuation byte (10xxxxxx).
    starts = None if text.isascii() else np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    n = len(text) if starts is None else len(starts)
    if not n or h3 % 100 >= 100 - plain_percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", n, None, None
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b = (cut if starts is None else int(starts[cut]) if cut < n else len(text) for cut in (first, second))
    text[b:b], text[a:a], text[:0] = SUFFIX, MIDDLE, PREFIX
    spm = h4 % 100 < spm_percent
    exchange(text, 0 if spm else a + WIDTH, b + 2 * WIDTH, len(text))
    return "spm" if spm else "psm", n, first, second - first


def restored(text: bytearray, form: str) -> None:
    """Undo ``rearranged`` on its output."""
    if form == "plain":
        return
    start, end = (0 if form == "spm" else text.index(SUFFIX)), len(text)
    second = text.index(PREFIX if form == "spm" else MIDDLE, start)
    exchange(text, start, second, end)
    suffix, middle = start + end - second, text.index(MIDDLE)
    for at in (suffix, middle, 0):
        del text[at:at + WIDTH]


def _buffer(text: pa.StringScalar) -> bytearray:
    return bytearray(text.as_buffer()) if text.is_valid else bytearray()


def rearrange(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
              spm_percent: int = 20) -> tuple[DataFrame, str]:
    """``docs`` with a struct (text, form, n, prefix_chars, middle_chars), and that column's name."""

    @F.arrow_udf("text string, form string, n long, prefix_chars long, middle_chars long")
    def run(keys: pa.Array, texts: pa.Array) -> pa.Array:
        out, rows = [], []
        for key, value in zip(keys.to_pylist(), texts):
            buffer = _buffer(value)
            rows.append(rearranged(buffer, key, plain_percent, spm_percent))
            out.append(bytes(buffer))
        forms, *counts = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(forms, pa.string()), *[pa.array(c, pa.int64()) for c in counts]],
            ["text", "form", "n", "prefix_chars", "middle_chars"])

    name = free_name(docs, "fim")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    return docs.withColumn(name, run(key, F.col(text))), name


@F.arrow_udf(T.StringType())
def _restore(texts: pa.Array, forms: pa.Array) -> pa.Array:
    out = []
    for value, form in zip(texts, forms.to_pylist()):
        buffer = _buffer(value)
        restored(buffer, form)
        out.append(bytes(buffer))
    return pa.array(out, pa.string())


def restore(text: Column, form: Column) -> Column:
    """The text that ``rearrange`` made ``text`` from."""
    return _restore(text, form)
