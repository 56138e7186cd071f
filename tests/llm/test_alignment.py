"""How the tokens of two tokenizers line up, against a plain version with other libraries."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelscope.llm import alignment, byte_bpe
from reelscope.llm.queries import tokenizer_file

TEXTS = [
    "The river runs under old bridges.", "Über den Straßen, 12345 Nächte", "ночью дождь", " two  spaces\n\tand\r\nlines ", "emoji 😀😀 <|endoftext|> <s>",
    "a", " ", "", None, "naïve café — “quotes” … ¼", "word " * 20_000,
]


def byte_letters():
    """The letters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def ends_of(ids, pieces):
    end, found = 0, {}
    for i in ids:
        end += len(pieces[i])
        found[end] = i
    return found


def plain_alignment(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    processor = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = byte_letters()
    a_bytes = {i: bytes(letters[c] for c in token) for token, i in tokenizer.get_vocab().items() if i < 50_256}
    name = processor.id_to_piece
    b_bytes = [bytes([int(name(i)[3:5], 16)]) if processor.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(32_000)]
    found = []
    for i, text in rows:
        a, b = ({}, {}) if not text else (ends_of(tokenizer.encode(f" {text}", add_special_tokens=False).ids, a_bytes), ends_of(processor.encode(text), b_bytes))
        if text and not (b"".join(map(a_bytes.get, a.values())) == f" {text}".encode() == b"".join(b_bytes[k] for k in b.values())):
            a, b = {}, {}
        groups, cut = [], ([], [])
        for end in sorted({*a, *b}):
            for tokens, own in zip((a, b), cut, strict=True):
                own += [str(tokens[end])] if end in tokens else []
            if end in a and end in b:
                groups.append("|".join(map(",".join, cut)))
                cut = ([], [])
        found.append((i, a, b, [(a[end], b[end]) for end in a if end in b], ";".join(groups)))
    counts = Counter(pair for *_, links, _ in found for pair in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [
        (i, len(a), len(b), len(links), len(links), sum(counts[pair] == most[pair[1]] for pair in links), sum(counts[pair] for pair in links), groups and sha256(groups.encode()).hexdigest())
        for i, a, b, links, groups in found
    ]


def test_alignment_against_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 60)
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (1, TEXTS[4]), (None, TEXTS[1])]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, block int, id string").repartition(3)
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = alignment.align_tokens(docs, ranks, model)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_alignment(rows), key=str)
    assert {tuple(r)[1:] for r in alignment.align_tokens(docs.where("text is null"), ranks, model).collect()} == {(0, 0, 0, 0, 0, 0, "")}
    assert alignment.align_tokens(docs.where("false"), ranks, model).count() == 0
