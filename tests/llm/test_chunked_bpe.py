import os

import numpy as np
from tokenizers import Tokenizer

from shelfcast.llm.chunked_bpe import encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_encoding_each_whole_text(spark):
    rng = np.random.default_rng(8)
    pieces = ["the", "Straße", "don't", " ", "  ", "\n\n", "\t", "x1y2", "...", "<|endoftext|>", "東京", "🙂", " ", " ", "'s", "é", "2024", "\r\n", "\x0b", "\x00"]
    texts = [None, "", " ", "\n", "a" * 5000, "word " * 3000] + ["".join(rng.choice(pieces, rng.integers(1, 80))) for _ in range(400)] + [" ".join(rng.choice(pieces, 30)) for _ in range(200)]
    whole = Tokenizer.from_file(FILE)
    for one_in in (1, 3):
        docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
        for r in encode_texts(docs, FILE, cut_one_in=one_in).collect():
            ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(r.tokens, "<u4").tolist() == ids
            assert r.decoded == whole.decode(ids, skip_special_tokens=False)
