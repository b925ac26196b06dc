import hashlib
import re

import pytest

from shelfcast.llm.middle_filling import fill_in_middle, output_digests, output_texts

LONG = "".join(f"line {i}\n" for i in range(9000)) + "x" * 40_000
TEXTS = ["one\ntwo\nthree", "", None, "\n\n\n", "no end", "marks <S> inside\nof it\n", "é ü\nß\n" * 7, LONG, "a\r\nb\n", "<P", "> M>\n<"] * 5


def by_hand(doc_id, text, changed=100):
    text = text or ""
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= changed:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("size", "changed"), [(1 << 14, 100), (5, 60)])
def test_outputs_and_restored_texts(spark, size, changed):
    texts = [t if size > 5 or t != LONG else "short\n" * 40 for t in TEXTS]
    rows = [(i, t, "row", 1) for i, t in enumerate(texts)] + [(3, texts[3], "row", 2)] * 4 + [(0, texts[0], "row", 2)]
    outputs = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, row string, at int").repartition(3), piece_bytes=size, changed=changed)
    want = sorted(((str(i), *by_hand(i, t, changed)) for i, t, *_ in rows), key=str)
    assert sorted((tuple(r) for r in output_texts(outputs).collect()), key=str) == want
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    want = sorted(((str(i), *by_hand(i, t, changed)[:4], digest(by_hand(i, t, changed)[4]), digest(t)) for i, t, *_ in rows), key=str)
    assert sorted((tuple(r) for r in output_digests(outputs).collect()), key=str) == want
    assert {"psm", "spm", "plain"} == {w[2] for w in want}


def test_null_ids_and_an_empty_table(spark):
    odd = spark.createDataFrame([(None, "a\nb"), (None, None)], "doc_id long, text string")
    assert sorted(r.n for r in output_digests(fill_in_middle(odd)).collect()) == [0, 2]
    assert output_digests(fill_in_middle(odd.limit(0))).collect() == []
