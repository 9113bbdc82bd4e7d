"""Rearranged texts against plain string slicing, and exact round trips."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshop.llm import fill_in_middle as fim


def sliced(text, key):
    """Form and output by slicing code points."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    pre, mid, suf = text[:a], text[a:b], text[b:]
    return ("spm", f"<S>{suf}<P>{pre}<M>{mid}") if h[3] % 100 < 20 else ("psm", f"<P>{pre}<S>{suf}<M>{mid}")


@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text("<PSM>é"), st.integers(0, 10**6))
def test_buffers_match_slices_and_come_back(text, number):
    buffer = bytearray(text.encode())
    form, n, *_ = fim.rearranged(buffer, f"1:{number}", 10, 20)
    assert (form, buffer.decode()) == sliced(text, f"1:{number}") and n == len(text)
    fim.restored(buffer, form)
    assert buffer.decode() == text


def test_all_rows_and_columns_survive(spark):
    rows = [(i, "añ b<" * (i % 7)) for i in range(300)]
    rows += [(1, "same row"), (1, "same row"), (None, "no id"), (None, None), (400, ""), (401, "x<M>y"), (402, "ü😀" * 400_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fim", F.lit("kept")).repartition(3)
    out, name = fim.rearrange(docs)
    got = out.select("*", fim.restore(F.col(name).text, F.col(name).form).alias("back")).collect()
    assert len(got) == len(rows) and {r.fim for r in got} == {"kept"} and name != "fim"
    for r in got:
        want = sliced(r.text or "", f"1:{'' if r.doc_id is None else r.doc_id}")
        assert (r[name].form, r[name].text) == want and r.back == (r.text or "")
        assert (r[name].prefix_chars is None) == (r[name].form == "plain")
    assert {r[name].form for r in got} == {"plain", "psm", "spm"}
    assert fim.rearrange(docs.limit(0))[0].count() == 0
