"""Aligned tokens against the tokenizers' own libraries and a plain search for cuts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.alignment import document_alignments, shared_ends

TEXTS = ["The  cat sat.", "", None, " ", "x ", "  lead", "tail  ", "a▁b", "naïve café ☕️ 日本語テキスト", "<|endoftext|> <s> </s>",
         "\x00\n\t\r\n    b", "The  cat sat.", "the cat sat on the mat " * 40, "ſﬁ ①", "\U0001f468‍\U0001f469 🇧🇷🇧🇷",
         "1234567 foo_bar(x);\n\n\n    return"]


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups_of = {}
    for doc_id, text in rows:
        wanted = (" " + (text or "")).encode()
        ids = a_model.encode(wanted.decode(), add_special_tokens=False).ids, b_model.encode(text or "")
        a_ends, at = [], 0
        for i in ids[0]:  # byte-level tokens have one character for each byte
            at += len(a_model.id_to_token(i))
            a_ends.append(at)
        b_bytes = [bytes([i - b_model.piece_to_id("<0x00>")]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        groups_of[doc_id] = []
        if not text or b"".join(b_bytes) != wanted:
            continue
        b_ends = np.cumsum([len(b) for b in b_bytes]).tolist()
        low = 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups_of[doc_id].append(([i for i, e in zip(ids[0], a_ends) if low < e <= cut],
                                      [i for i, e in zip(ids[1], b_ends) if low < e <= cut]))
            low = cut
    links = {d: [(a, b) for g in groups for a in g[0] for b in g[1]] for d, groups in groups_of.items()}
    counts = Counter(pair for pairs in links.values() for pair in set(pairs))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    out = {}
    for d, groups in groups_of.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out[d] = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links[d]),
                  sum(counts[p] == most[p[0]] for p in links[d]), sum(counts[p] for p in links[d]),
                  hashlib.sha256(text.encode()).hexdigest() if groups else "")
    return out


def test_documents_equal_a_plain_alignment(spark, scratch):
    rng = random.Random(1)
    letters = "abc deé.,\n ñ日"
    rows = list(enumerate(TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(150)]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in document_alignments(spark, scratch).collect()}
    assert got == expected(rows)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_alignments(spark, scratch).collect() == []


def test_shared_ends():
    rng = np.random.default_rng(2)
    for _ in range(500):
        size = rng.integers(1, 60)
        a, b = (np.append(np.flatnonzero(rng.random(size) < rng.random()), size) for _ in range(2))
        a_last, b_last = shared_ends(a, b)
        assert a[a_last].tolist() == b[b_last].tolist() == np.intersect1d(a, b).tolist()
