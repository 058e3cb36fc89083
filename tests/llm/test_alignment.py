"""Alignment of two tokenizers against a plain version that encodes every text alone."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from paddock.llm import alignment

PIECES = ["the", "Café", "déjà-vu", "<|endoftext|>", "<s>", " ", " ", "\n\n", "\t", "   ", " ", "日本語", "🙂", "it's", "1234567", "\x1d", "!?", "\r\n", "ß", ".", "\u0085"]


@pytest.fixture(scope="module")
def files():
    return alignment.read_files(os.environ["TOKENIZER_DIR"])


def plain_groups(text, first, second, alphabet):
    """Groups of ids, or none if the tokens of either don't join to the text after a space."""
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    parts = ([bytes(alphabet[c] for c in first.id_to_token(i)) for i in a],
             [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]])
    if not text or any(b"".join(part) != (" " + text).encode() for part in parts):
        return []
    groups, group, at = [], ([], []), [0, 0]
    waiting = [list(zip(a, parts[0])), list(zip(b, parts[1]))]
    while waiting[0] or waiting[1]:
        side = 0 if at[0] <= at[1] else 1
        id, token = waiting[side].pop(0)
        group[side].append((id, at[side], at[side] + len(token)))
        at[side] += len(token)
        if at[0] == at[1]:
            groups.append(group)
            group = ([], [])
    return groups


def test_equals_plain_alignment(spark, files):
    draw = random.Random(5)
    texts = ["".join(draw.choices([*PIECES, *[" " + p for p in PIECES]], k=draw.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "  ", "a▁b", "a ▁", "plain words again", "plain words again", "x" * 5000, "word " * 3000]
    first = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_TOKENIZER))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_MODEL))
    aligned = [plain_groups(text or "", first, second, alignment.byte_alphabet()) for text in texts]
    links = [[(i, j) for a, b in groups for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)] for groups in aligned]
    counts = Counter(link for found in links for link in found)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in alignment.align_tokens(docs, files).collect()}
    assert len(got) == len(texts)
    for k, (groups, found) in enumerate(zip(aligned, links)):
        spelled = ";".join("|".join(",".join(str(token[0]) for token in side) for side in group) for group in groups)
        wanted = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
                  sha256(spelled.encode()).hexdigest() if spelled else "", sum(counts[link] == best[link[1]] for link in found), sum(counts[link] for link in found))
        assert tuple(got[k])[1:] == wanted, texts[k]


def test_odd_tables(spark, files):
    docs = spark.createDataFrame([(1, "same text", "x"), (1, "same text", "x"), (None, None, None)], "doc_id long, text string, n_links string")
    got = sorted(tuple(r) for r in alignment.align_tokens(docs, files).fillna(-1).collect())
    assert got[0] == (-1, 0, 0, 0, 0, "", 0, 0) and got[1] == got[2] and got[1][1] > 0
    assert alignment.align_tokens(docs.where("false"), files).collect() == []
