"""SentencePiece encoding and the alignment of two tokenizers."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from vertexload.llm import alignment, pieces

ODD_TEXTS = ["a \t b\t c\n\n d\x1c e\x85f \u00a0 g\u3000 h  \n", "it's  Bob's\r\n\r\nline ", None, "", " ", "  two  spaces ", "\n\n\t", "tab\tand\x00nul", "a ▁ mark", "<s>plain</s><0x0A>", "naïve ①😀语", "x" * 3000, " " * 3000 + "end", "<|endoftext|> twice <|endoftext|>"]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(pieces.vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_random_texts_are_encoded_as_the_library_does(model, library):
    encoder, draw = pieces.PieceEncoder(model), random.Random(5)
    parts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())] + [" ", "  ", "\n", "①"] * 2000
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 20)))
        assert numbers(encoder.encode(text)) == library.encode(text), text


def test_encoding_whole_tables(spark, model, library):
    rows = [(i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no key", 1), (3, "a repeated key", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = pieces.encode(docs, model).collect()
    expected = [(key, library.encode(text or "", add_bos=True, add_eos=True)) for key, text, _ in rows]
    assert Counter((r.doc_id, tuple(numbers(r.ids))) for r in found) == Counter((k, tuple(ids)) for k, ids in expected)
    assert Counter(r.decoded for r in found) == Counter(library.decode(ids) for _, ids in expected)
    assert pieces.encode(docs.limit(0), model).count() == 0


def plain_alignment(text, ours, library):
    """Groups and links of one text, by walking both id lists side by side."""
    whole = f" {text or ''}".encode()
    letters = alignment.byte_letters()
    a = ours.encode(whole.decode(), add_special_tokens=False).ids if text else []
    b = library.encode(text or "")
    bytes_a = [bytes(letters[c] for c in ours.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(library.id_to_piece(i)[1:-1], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return 0, 0, "", []
    groups, links, i, j, end_a, end_b = [], [], 0, 0, 0, 0
    from_a = from_b = 0
    while i < len(a) or j < len(b):
        if end_a <= end_b:
            end_a, i = end_a + len(bytes_a[i]), i + 1
        else:
            end_b, j = end_b + len(bytes_b[j]), j + 1
        if end_a == end_b:
            groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
            links.append((a[i - 1], b[j - 1]))
            from_a, from_b = i, j
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_a_walk_over_both_id_lists(spark, model, library):
    vocabulary = alignment.read_vocabulary("byte_bpe_50k.json")
    ours = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours.encode_special_tokens = True
    texts = [*ODD_TEXTS, *["the thing that the other one said"] * 3, "tokenization of untokenizable words", "the"]
    draw = random.Random(2)
    texts += ["".join(draw.choices([*" \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000", " ", "the", "’s", "'s", "12", "é", "語", "...", "😀"], k=40)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    expected = [plain_alignment(t, ours, library) for t in texts]
    count = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    found = {r.doc_id: r for r in alignment.with_collection_counts(alignment.align(docs, vocabulary, model)).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row.n_a, row.n_b, row.groups, [*zip(*[iter(numbers(row.links))] * 2)]) == (n_a, n_b, groups, links), texts[i]
        assert row.count_sum == sum(count[x] for x in links)
        assert row.n_best == sum(count[x] == best[x[1]] for x in links)
    assert alignment.with_collection_counts(alignment.align(docs.limit(0), vocabulary, model)).count() == 0


def test_long_texts_take_the_other_library(spark):
    encoder = alignment.ByteEncoder(alignment.read_vocabulary("byte_bpe_50k.json"))
    assert encoder.ranked is not None
    text = "many  words, and numbers 123 \n\n" * 100
    assert encoder.encode(text) == encoder.library.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(" " * alignment.LONG_TEXT)) > 0
