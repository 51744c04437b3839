"""Aligned tokens against a walk along both token sequences. Texts are made up for the tests."""

import hashlib
import os
from collections import Counter

from tokenizers import Tokenizer

from incidentstar.llm.alignment import alignment_report, load_pieces
from incidentstar.llm.jobs import pieces_file, ranks_file
from incidentstar.operators import joins

TEXTS = [None, "", " ", "a▁b", "Überzeugung, naïve 漢字 and 😀!", "x" + " " * 150_000 + "<|endoftext|></s>\x00", "the cat sat on the mat\n" * 400, "the cat", "the cat", "don't re-encode é"]


def pieces_of(text, start_of):
    """Start, end and id of each token."""
    out, at = [], 0
    for token, content in start_of(text):
        out.append((at, at + len(content), token))
        at += len(content)
    return out


def expected(rows):
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    model = load_pieces(pieces_file())

    def first(text):  # offsets are in characters of the byte alphabet: one for each byte
        return [(i, byte_level.id_to_token(i)) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids]

    def second(text):
        return [(i, b"." if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]

    counts, documents = Counter(), []
    for doc_id, text in rows:
        links, groups = [], []
        a, b = (pieces_of(text, side) if text and "▁" not in text else [] for side in (first, second))
        for x in a:
            links += [(x[2], y[2]) for y in b if y[0] < x[1] and x[0] < y[1]] if len(b) < 1000 else []
        if len(b) >= 1000:  # long texts: the same pairs in one walk
            i = j = 0
            while i < len(a) and j < len(b):
                links.append((a[i][2], b[j][2]))
                x, y = a[i][1], b[j][1]
                i, j = i + (x <= y), j + (y <= x)
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        i = j = 0
        for cut in cuts:
            k, m = i, j
            while k < len(a) and a[k][1] <= cut:
                k += 1
            while m < len(b) and b[m][1] <= cut:
                m += 1
            groups.append(",".join(str(x[2]) for x in a[i:k]) + "|" + ",".join(str(y[2]) for y in b[j:m]))
            i, j = k, m
        counts.update(links)
        documents.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, a, b, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest) for i, a, b, g, links, digest in documents]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))


def test_alignment(spark, monkeypatch):
    rows = [(k if k != 7 else None, text) for k, text in enumerate(TEXTS)] + [(3, "again")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, pairs string, row int").repartition(3)
    found = ordered(alignment_report(docs, ranks_file(), pieces_file()).collect())
    assert found == ordered(expected(rows))
    # Without a broadcast the counts are joined by a shuffle, with the same result.
    monkeypatch.setattr(joins.maybe_broadcast, "__defaults__", (None, -1))
    assert ordered(alignment_report(docs, ranks_file(), pieces_file()).collect()) == found
    assert alignment_report(docs.where("doc_id = -1"), ranks_file(), pieces_file()).collect() == []
