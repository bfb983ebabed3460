"""Aligned tokens against a plain Python version with the tokenizers' own libraries, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from housewright.llm import token_alignment

SCHEMA = "doc_id bigint, text string, tokens string, id int, a int, n int"


def made_up_texts() -> list[str | None]:
    draw = random.Random(9)
    parts = ["the ", "Übung ", "don't ", "\n\n", "   ", "1234", "été", "日本語", "🙂", "\t", "<s>", "<|endoftext|>", "in", "tion", "'ll", ".", "\r\n", "a\x00b"]
    texts = ["".join(draw.choices(parts, k=draw.choice([1, 3, 20, 200]))) for _ in range(80)]
    # The visible space is a space to one of the models, so that text can't be given back.
    return texts + [None, "", " ", "\n", "a", "same words here", "same words here", "odd ▁ one", "x" * 3000, " " * 3000, "word and " * 40_000]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_MODEL))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    byte = token_alignment._byte_of_character()

    def ends(ids: list[int], read) -> tuple[list[int], bytes]:
        data, found = b"", []
        for i in ids:
            data += read(i)
            found.append(len(data))
        return found, data

    def piece(i: int) -> bytes:
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    aligned = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        (ends_a, data_a), (ends_b, data_b) = ends(a, lambda i: bytes(byte[c] for c in first.id_to_token(i))), ends(b, piece)
        if not text or not data_a == data_b == b" " + text.encode():
            aligned.append(([], [], [], []))
            continue
        place_b, groups, links, i, j = {end: k for k, end in enumerate(ends_b)}, [], [], 0, 0
        for k, end in enumerate(ends_a):
            if end in place_b:
                groups.append(",".join(map(str, a[i : k + 1])) + "|" + ",".join(map(str, b[j : place_b[end] + 1])))
                links.append((a[k], b[place_b[end]]))
                i, j = k + 1, place_b[end] + 1
        aligned.append((a, b, groups, links))
    counts, best = Counter(link for *_, links in aligned for link in links), {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (
            len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for a, b, groups, links in aligned
    ]


def test_alignment(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "t", 1, 2, 3) for i, text in enumerate(texts)], SCHEMA).repartition(5)
    found = token_alignment.alignment_digests(docs).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == dict(enumerate(plain_alignment(texts)))
    assert len(found) == len(texts)


def test_no_documents_and_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a word"), (1, "a word"), (1, "a word")], "doc_id bigint, text string")
    found = token_alignment.alignment_digests(docs).collect()
    assert len(found) == 3 and len({row[1:] for row in found}) == 1
    assert found[0].count_sum == 3 * found[0].n_links
    assert token_alignment.alignment_digests(docs.limit(0)).collect() == []


def test_vocabulary_without_merge_order_is_refused(tmp_path):
    path = tmp_path / "model.json"
    path.write_text('{"added_tokens": [], "model": {"vocab": {"a": 0, "b": 1, "c": 2, "ab": 4, "bc": 3}, "merges": [["a", "b"], ["b", "c"]]}}')
    with pytest.raises(ValueError, match="order"):
        token_alignment.ByteTokens(str(path))
