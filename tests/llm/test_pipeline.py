"""The whole corpus pipeline on made-up documents with columns of its own helpers' names. The secret is made up."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
from odoflow.llm.tokens import _encoding, tokenizer_folder

HELPER_NAMES = ["_id", "_key", "_plan", "_rejected", "plan", "rejected", "text_key", "id_or_none"]
SECRET = "hunter2hunter2"


def test_texts_come_out_filtered_once_and_without_secrets(spark, scratch_dir):
    draw = random.Random(8)
    words = [f"word{i}" for i in range(900)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(40)]
    texts[3] += f"\npassword = {SECRET}"
    copies = [text + " end" for text in texts[:10]]
    junk = ["short", None, "again and " * 200]
    rows = [(i, text, "en", f"s{i % 2}", *["kept"] * len(HELPER_NAMES)) for i, text in enumerate(texts + copies + junk)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in HELPER_NAMES)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == spark.read.parquet(f"{scratch_dir}/documents.parquet").columns
        assert {tuple(r) for r in docs.select(*HELPER_NAMES).distinct().collect()} == {("kept",) * len(HELPER_NAMES)}

    assert docs.where(docs["text"].contains(SECRET)).isEmpty()

    pieces, lengths = defaultdict(dict), {}
    for r in corpus_pipeline.run(spark, scratch_dir).collect():
        pieces[r.doc_id][r.start, r.sequence_id, r.offset] = bytes(r.ids)
        lengths[r.doc_id] = r.doc_tokens
    assert set(pieces) <= set(range(40))
    sizes = {doc: sum(map(len, parts.values())) // 4 for doc, parts in pieces.items()}
    assert all(sizes[doc] % lengths[doc] == 0 for doc in pieces)
    # The mix takes some documents twice, and each copy may be cut elsewhere.
    once = [doc for doc in pieces if sizes[doc] == lengths[doc] and doc != 3]
    decode = _encoding(tokenizer_folder(None)).decode
    for doc in once:
        ids = b"".join(part for _, part in sorted(pieces[doc].items()))
        assert decode([int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids) - 4, 4)]) == texts[doc]
    assert once
