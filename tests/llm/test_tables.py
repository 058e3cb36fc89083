"""Each operator on small tables with nulls, repeated rows and clashing columns, and on no rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import backoff, contamination, language, line_rules, pages, pieces, pseudonyms, quality, similarity, token_counts

PROSE = "the quick brown fox jumps over the lazy dog and then it runs far away into the deep green woods where nobody can follow"
# Made-up rows; ids repeat and are missing on purpose, and extra columns have the names of results.
ROWS = [(1, PROSE, "en", 0), (2, PROSE, "en", 0), (2, PROSE, "en", 0), (3, PROSE + " today", None, 1), (None, None, None, None),
        (4, "", "de", 2), (5, "der hund und die katze sind nicht im haus", "de", 3), (None, PROSE, "en", 4), (6, "Call +1 (499) 555-6503 now", "en", 5)]
SCHEMA = "doc_id long, text string, lang string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({"n_words": F.lit("x"), "row": F.lit(1), "key": F.lit(2), "matches": F.lit(3)})


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


def operators(vocabulary):
    known = ["▁", "a", "b", "the"]
    return {
        "counts": lambda d: token_counts.count_tokens(d, known),
        "language": lambda d: language.identify(d, language.fit(d), d.columns),
        "similar": similarity.join_similar,
        "pages": lambda d: pages.extract(d, d.columns, "text"),
        "encode": lambda d: pieces.decode(pieces.encode(d, vocabulary), vocabulary),
        "quality": lambda d: quality.with_statistics(d, d.columns),
        "pseudonyms": lambda d: pseudonyms.pseudonymize_column(d, "k"),
        "lines": lambda d: line_rules.clean(d, d.columns),
        "backoff": lambda d: backoff.score(d, F.col("doc_id") != 5),
    }


@pytest.mark.parametrize("name", list(operators(None)))
def test_every_row_has_its_result_and_no_rows_have_none(docs, vocabulary, name):
    run = operators(vocabulary)[name]
    assert len(run(docs).collect()) == len(ROWS)
    assert run(docs.where("false")).collect() == []


def test_similar_texts_share_a_class(docs):
    got = sorted((r["doc_id"] or 0, r["class_id"] or 0, r["n_links"]) for r in similarity.join_similar(docs).collect())
    assert got == [(0, 0, 0), (0, 1, 4), (1, 1, 4), (2, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 0), (5, 5, 0), (6, 6, 0)]
    kept = similarity.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6]


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 4)
    words = [f"w{i}" for i in range(120)]
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 40)]
    rows = [(i, text) for i, text in enumerate(near)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in near]
    wanted = {i: sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)}
    got = {r["doc_id"]: r["n_links"] for r in similarity.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == wanted


def test_empty_blocks_add_no_links(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_BYTES", 600)
    texts = [" ".join(f"w{pair}x{k}" for k in range(100)) + end for pair in range(16) for end in ("", " more")]
    got = similarity.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {i: (i - i % 2, 1) for i in range(32)}


def test_benchmark_items_are_found_and_others_not(spark, docs):
    items = spark.createDataFrame([("a", " ".join(PROSE.split()[3:20])), ("b", "words that no document has in it at all, ever"), ("c", None), ("d", "")],
                                  "item_id string, text string")
    found = contamination.find_items(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"], r["first_word"]) for r in found) == [(i, "a", 3) for i in (0, 1, 2, 2, 3)]
    left = contamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 4, 5, 6]
    assert contamination.find_items(docs, items.where("false")).count() == 0


def test_runs_of_rare_words_count(spark, monkeypatch):
    # Made-up texts: no word but "the" is more than a few of 20,000, and the phrase is met in different blocks.
    filler = [" ".join(f"w{i * 50 + k}" for k in range(50)) for i in range(400)]
    phrase = "Quartz lantern beside seven herons"
    texts = [*filler[:200], f"the {phrase} slept", *filler[200:], f"under the {phrase}", phrase, " ".join(reversed(phrase.split())), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learn = F.col("doc_id") < 402
    monkeypatch.setattr(backoff, "COUNTED_TOGETHER", 5000)
    got = {r["doc_id"]: r for r in backoff.score(docs, learn).collect()}
    assert got[402]["base_score"] == pytest.approx(got[403]["base_score"])
    assert got[402]["score"] > got[403]["score"] + 3

    lines = [["<", *(text or "").lower().split(), ">"] for text in texts]
    seen = Counter(tuple(line[i:i + n]) for line in lines[:402] for n in (1, 2, 3) for i in range(len(line) - n + 1))
    counts = [n for (word, *more), n in seen.items() if not more and word not in "<>"]
    totals = backoff.Totals(sum(counts) + 402, len(counts) + 1, 402, tuple(counts.count(k) for k in range(1, 5)))
    for i, line in enumerate(lines):
        total = 0.0
        for at in range(1, len(line)):
            chance = 402 / totals.tokens if line[at] == ">" else 10 ** backoff.word_log10(np.array([seen[line[at],]]), totals)[0]
            for n, passed_on in zip((1, 2), backoff.PASSED_ON):
                if at >= n:
                    chance = (seen[tuple(line[at - n:at + 1])] + passed_on * chance) / (seen[tuple(line[at - n:at])] + passed_on)
            total += np.log10(chance)
        assert got[i]["score"] == pytest.approx(total) and got[i]["train_tokens"] == totals.tokens


def test_pseudonyms_keep_format_links_and_checks(spark):
    # Made-up personal data.
    values = ["+1 (499) 555-6503", "4041894974608795", "4041 8949 7460 8795", "ann.92@mail2.example.com", "10.23.45.67", "1984-02-29", "078-05-1120"]
    rows = spark.createDataFrame([(f"see {v}, and {v}.",) for v in values] + [("no 4041894974608796 or 2023-02-30",), (None,)], "text string")
    got = [r["text"] for r in pseudonyms.pseudonymize_column(rows, "k").collect()]
    shape = lambda text: re.sub("[a-z]", "a", re.sub(r"\d+" if "." in text and "@" not in text else r"\d", "9", text))
    for value, text in zip(values, got):
        first, second = re.fullmatch("see (.*), and (.*)[.]", text).groups()
        assert first == second != value and shape(first) == shape(value)
    assert got[1][4:20] == got[2][4:23].replace(" ", "")
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(got[1][4:20]))).first()[0]
    assert got[-2:] == ["no 4041894974608796 or 2023-02-30", None]


def test_names_of_secrets_count_in_any_case(spark):
    # Made-up secrets.
    rows = spark.createDataFrame([('TOKEN = "9233A8EC55D1B07F"',), ("API_KEY=9233A8EC55D1B07F",), ("Password: 9233A8EC55D1B07F",)], "text string")
    assert not [r["text"] for r in pseudonyms.pseudonymize_column(rows, "k").collect() if "9233A8EC55D1B07F" in r["text"]]


def test_secrets_that_look_like_something_else_are_replaced(spark):
    # Made-up secrets: digits only, a card and a date that fail their check, and a short one.
    texts = ["api_key=1234567890123456", "password: 20231345678901", "token=4929-1234-1234-1234", "password=hunter2", "x 12 a@b.org secret: '2023-13-45-ab'"]
    prose = "The token: something plain, 4929-1234-1234-1234"
    rows = spark.createDataFrame([(text,) for text in [*texts, prose]], "text string")
    got = [r["text"] for r in pseudonyms.pseudonymize_column(rows).collect()]
    for text, new in zip(texts, got):
        name, value = re.fullmatch(r"(.*[=:] ?'?)([\w-]+)'?", text).groups()
        assert value not in new and len(new) == len(text) and new.split("=")[0].split(":")[0][-5:] == name.strip("=: '")[-5:]
    assert got[-1] == prose


def test_numbers_after_a_card_are_not_drawn_in(spark):
    # Made-up card and what may follow it.
    card, after = "4041 8949 7460 8795", ["12/27", "123", "10.23.45.67", "192.168.1.10", "7"]
    rows = spark.createDataFrame([(f"{number} {text}",) for number in (card, card.replace(" ", "")) for text in after], "text string")
    got = [r["text"] for r in pseudonyms.pseudonymize_column(rows, "k").collect()]
    assert len({text[:19] for text in got[:5]}) == len({text[:16] for text in got[5:]}) == 1
    assert got[0][:19] != card and got[0][:19].replace(" ", "") == got[5][:16]
    assert [text[20:] for text in got[:2]] == after[:2] and not any(text.endswith(address) for text in got for address in after[2:4])


def test_permutations_are_one_to_one(spark):
    key = F.lit("k")
    codes = spark.range(1000).select(pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), key, "x").alias("p"))
    days = spark.range(73049).select(pseudonyms.permute_number(F.col("id"), pseudonyms.DAY_HALVES, key, "x").alias("p"))
    assert codes.distinct().count() == 1000
    assert days.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first()[:] == (73049, 0, 73048)


def test_rare_languages_are_learned_whole(spark):
    rows = [(f"the house number {i} is old", "en") for i in range(3000)] + [("das haus ist alt", "de"), ("der hund ist klein", "de")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), rows=20)
    assert model.languages == ["de", "en"]
    assert np.exp(model.prior) == pytest.approx([3 / 3004, 3001 / 3004])


def test_models_hold_out_of_sample(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    named = language.identify_documents(spark, sf001).where("held_out").join(docs, "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    judged = quality.score_documents(spark, sf001).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()
    assert len(judged) == 2 and all(r["right"] > 0.9 for r in judged)
    scored = backoff.score_documents(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
