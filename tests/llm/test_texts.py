"""Exact checks of everything that works on single texts, against plain Python."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from paddock.llm import backoff, contamination, line_rules, pages, pieces, similarity, texts, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts with what real ones bring along: no words, odd spaces, other scripts, repeats and long words.
ODD = ["", " ", "\n\n", "a", "one two\tthree\r\nfour  five six", "é ñ ß x 漢字 😀", "x" * 5000, "a b c d e a b c d e", "\x00 \x01b",
       "same line.\nsame line.\n\nother", "Licensed under the rules.\nProse is here, and there is more of it."]


def arrow(values):
    return texts.filled(pa.array(values, pa.string()))


def test_words_and_runs_match_plain_python():
    data, offsets = texts.utf8(arrow([*ODD, None]))
    words = texts.words(data, offsets)
    raw = data.tobytes()
    found = [raw[a:b].decode() for a, b in zip(words.start, words.end)]
    assert [found[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == [WORD.findall(t) for t in [*ODD, ""]]
    hashes = texts.range_hashes(data, words.start, words.end)
    assert len(set(hashes.tolist())) == len(set(found))
    runs, at = texts.shingles(hashes, words.offsets, 5)
    wanted = [max(1, len(w) - 4) if (w := WORD.findall(t)) else 0 for t in [*ODD, ""]]
    assert np.diff(at).tolist() == wanted


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def test_piece_counts_are_greedy_longest_match(model):
    known = token_counts.read_pieces(model)
    automaton, vocabulary = token_counts.build_automaton(known), set(known)

    def greedy(word):
        n = at = 0
        while at < len(word):
            end = next((end for end in range(min(len(word), at + 32), at, -1) if word[at:end] in vocabulary), 0)
            if not end:
                return 0
            at, n = end, n + 1
        return n

    random = np.random.default_rng(0)
    for word in [*"".join(ODD).split(), *("".join(random.choice(list("thearnisé-_.0"), 12)) for _ in range(500))]:
        assert token_counts.count_pieces(automaton, "▁" + word[:200]) == greedy("▁" + word[:200])


def test_encoding_equals_the_reference_library_and_decodes(model):
    vocabulary, library = pieces.read_vocabulary(model), sentencepiece.SentencePieceProcessor(model_file=model)
    random = np.random.default_rng(1)
    cases = [*ODD, "a" + " " * 37 + "b  ", *("".join(random.choice(list(" ae-=_/.0tshn\né"), 40)) for _ in range(800))]
    coded = pieces.encode_batch(pieces.Encoder(vocabulary), arrow(cases))
    assert coded.to_pylist() == [library.encode(case) for case in cases]
    assert pieces.decode_batch(vocabulary.spelled, coded).to_pylist() == cases


def test_line_rules_count_what_the_text_holds():
    got = [column.to_pylist() for column in line_rules.judge(arrow(ODD))]
    for i, text in enumerate(ODD):
        words = WORD.findall(text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert [got[k][i] for k in range(5)] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                                 len(lines) - len(set(lines)), len(repeated)]
    assert got[8][-1] == "Prose is here, and there is more of it."


def test_verdicts_follow_the_loss():
    prose = " ".join(f"word{i}" for i in range(18)) + "."
    notice = "All rights reserved. See our privacy policy and the terms of use of this site."
    symbols = "\n".join("# * | < >" for _ in range(6))
    cases = {
        prose: (True, prose),
        f"{prose}\n{notice}": (True, prose),
        "\n".join([prose, *[f"{notice} {i}" for i in range(14)]]): (False, prose),
        f"{prose}\n{symbols}": (False, prose),
        # Prose may mention what notices are about, in its only line too.
        f"They wrote a privacy policy. {prose}": (True, f"They wrote a privacy policy. {prose}"),
        # Whole characters end a line, not bytes.
        f"{prose}\nnie się\nلماذا؟": (True, f"{prose}\nلماذا؟"),
    }
    *_, kept, removed, cleaned = (column.to_pylist() for column in line_rules.judge(arrow(cases)))
    assert dict(zip(cases, zip(kept, cleaned))) == cases
    assert removed == [len(WORD.findall(text)) - len(WORD.findall(left)) for text, left in zip(cases, cleaned)]


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain words", ""), ("<p>unclosed <b>tag<p>next", ""),
    ("<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One &amp;\n two<br>three</p></article><footer>end</footer>", "Title\nOne & two three"),
    ("<main><p>Text.</p><div class='comments'><p>Nice!</p></div><script>var t='</p>'</script><p>More.</p></main>", "Text.\nMore."),
    ("<div><p>It is the story of a man and of the sea that he had to leave behind for good.</p><p>Short one.</p>"
     "<p>And so it was that they came to the end of the road, and there was no way on.</p></div><div><a href=a>x</a> <a href=b>y</a></div>",
     "It is the story of a man and of the sea that he had to leave behind for good.\nShort one.\n"
     "And so it was that they came to the end of the road, and there was no way on."),
])
def test_main_text_of_pages(html, text):
    assert pages.main_text(html) == text


def test_chances_after_every_run_add_up_to_one():
    lines = [["<", *text.split(), ">"] for text in ("a b a c", "a b a b", "b a b", "c d", "e", "", "a b b f a a")]
    seen = Counter(tuple(line[i:i + n]) for line in lines for n in (1, 2, 3) for i in range(len(line) - n + 1))
    words = [word for (word, *more) in seen if not more and word not in "<>"]
    tokens = sum(seen[word,] for word in [*words, ">"])
    totals = backoff.Totals(tokens, len(words) + 1, len(lines), tuple(sum(seen[word,] == k for word in words) for k in range(1, 5)))
    alone = {word: 10 ** backoff.word_log10(np.array([seen[word,]]), totals)[0] for word in [*words, "never seen"]} | {">": backoff.end_chance(totals)}
    assert sum(alone.values()) == pytest.approx(1)
    # Every two tokens, followed by each one that may come next.
    lines = [(first, second, word) for first in ["<", *alone] for second in alone if ">" not in (first, second) for word in alone]
    numbers = {word: 2 * i + 1 for i, word in enumerate(["<", *alone])}
    offsets = np.arange(len(lines) + 1) * 3
    runs = backoff.find_runs(np.array([numbers[word] for line in lines for word in line], np.uint64), offsets)
    n, chance = np.zeros(len(runs.found) + 1, int), np.zeros(len(runs.found) + 1)
    for length, places in enumerate(runs.places):
        for at, place in enumerate(places[:len(runs.places[0])].tolist()):
            if at % 3 >= length:
                n[place] = seen[lines[at // 3][at % 3 - length:at % 3 + 1]]
    for word, place in zip([word for line in lines for word in line], runs.places[0].tolist()):
        chance[place] = np.log10(alone.get(word, 1))
    got = backoff.traverse(backoff.build_automaton(runs, n, chance), runs.places[0], offsets)[2::3]
    assert np.allclose((10 ** got).reshape(-1, len(alone)).sum(axis=1), 1)


def test_lanes_read_as_one(monkeypatch):
    draw = np.random.default_rng(4)
    offsets = np.cumsum([0, 2, 700, 3, 50])
    runs = backoff.find_runs(draw.integers(0, 9, offsets[-1]).astype(np.uint64) * np.uint64(2) + np.uint64(1), offsets)
    automaton = backoff.build_automaton(runs, draw.integers(1, 9, len(runs.found) + 1), np.log10(draw.random(len(runs.found) + 1)))
    whole = backoff.traverse(automaton, runs.places[0], offsets)
    monkeypatch.setattr(backoff, "LANE", 7)
    assert np.array_equal(backoff.traverse(automaton, runs.places[0], offsets), whole)


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = similarity.choose_bands(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall and bands * rows <= similarity.MOST_HASHES


def test_fingerprint_tables_find_all_within_the_radius():
    random = np.random.default_rng(2)
    items = random.integers(0, 2**63, 50, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in random.choice(64, random.integers(0, 12), replace=False)) for _ in range(400)], np.uint64)
    near = items[random.integers(0, 50, 400)] ^ flips
    window = contamination.Windows(1, items, np.arange(50), np.zeros(50, int), [contamination._table(v) for v in contamination._blocks(items)])
    got = set(zip(*(part.tolist() for part in contamination._near(window, near))))
    assert got == {(i, j) for i in range(400) for j in range(50) if bin(int(near[i] ^ items[j])).count("1") <= contamination.RADIUS}


def test_passages_with_a_changed_word_are_found():
    # Made-up items and passages: each has one word replaced and lies at some place of a longer text.
    random = np.random.default_rng(5)
    some = lambda n: [f"w{k}" for k in random.integers(0, 5000, n)]
    items = [some(n) for n in random.integers(40, 70, 60)]
    index = contamination.build_index([(i, " ".join(item)) for i, item in enumerate(items)])
    runs = lambda line: Counter(tuple(line[k:k + 5]) for k in range(len(line) - 4))
    passages, wanted = [], set()
    for i, item in enumerate(items * 20):
        edited = list(item)
        edited[random.integers(len(item))] = "changed"
        a, b = runs(item), runs(edited)
        if (a & b).total() >= 0.8 * (a | b).total():
            wanted.add((len(passages), i % len(items)))
        passages.append(" ".join([*some(random.integers(0, 30)), *edited, *some(20)]))
    found = contamination.search(arrow(passages), index, contamination.WIDTH, contamination.THRESHOLD)
    assert len(wanted) > 500 and wanted <= set(found)
