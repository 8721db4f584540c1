"""Tests for toxicity scoring and text deobfuscation, using synthetic insults and obfuscations."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from loadstone.llm import deobfuscation, queries
from loadstone.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from loadstone.llm.words import encode_words
from loadstone.sources.parquet_files import load_table
from tests.llm.corpora import corpus, documents, generate_prose, words
from tests.samples import table

INSULTS = ["idiot", "stupid", "loser", "moron"]
HARMLESS_WORDS = ["hello", "good", "2024", "story", "well"]


def generate_text_with_words(seed, num_words, extra_words):
    rng = random.Random(seed)
    tokens = words(seed, num_words)
    for word in extra_words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def make_labels_df(spark, *rows):
    return table(spark, "doc_id bigint, toxic int", *rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text_with_words(
            n, 80, HARMLESS_WORDS + rng.choices(INSULTS, k=3 * (n % 4 == 0))
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    docs_df = documents(
        spark, *enumerate(texts), (0, texts[0]), (None, texts[1]), (5, None)
    )
    return fit_toxicity_model(docs_df, make_labels_df(spark, *labels), max_examples=300)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("$tup!d L0SER!", "stupid loser"),
        ("hello i d i o t, good", "hello idiot good"),
        ("m.o.r.o.n s-t-u-p-1-d", "moron stupid"),
        ("hello id iot good st up1 d story", "hello idiot good stupid story"),
        ("good moro n. Well", "good moron well"),
        ("l  o  s  e  r\nstory", "loser story"),
        ("stuuuupiiid l000ser", "stupid loser"),
        ("id​iot mоrоn ｌoser", "idiot moron loser"),
        ("Hello, good story (2024).\nWell...", "hello good story 2024 well"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert model.characters.restore(pa.array([written])).to_pylist() == [meant]


def test_does_not_merge_plain_words_or_separate_texts(model):
    texts = ["good id", "iot well", "", " ".join(words("unseen", 5_000)), "id"]
    assert model.characters.restore(pa.array(texts)).to_pylist() == texts


@pytest.mark.parametrize("word", ["l0o1.s", "1|!1", "a--b4", "$$t7u", "mo00r"])
def test_decoder_finds_minimum_cost_path(model, word):
    lattice = deobfuscation._build_lattice(encode_words(pa.array([word])))
    costs = np.column_stack([lattice.costs[lattice.codes], lattice.skip_costs])

    def evaluate_path(arcs):
        total_cost, context, text = 0, 0, ""
        for position, (code, arc) in enumerate(zip(lattice.codes, arcs)):
            total_cost += costs[position, arc]
            if code_point := lattice.points[code, arc]:
                symbol = lattice.symbols[code, arc]
                total_cost = total_cost + model.characters.costs[context, symbol]
                text = text + chr(code_point)
                context = (
                    (context * deobfuscation.NUM_SYMBOLS + symbol)
                    % len(model.characters.costs)
                    if symbol
                    else 0
                )
        return total_cost, " ".join(text.split())

    _, best_text = min(
        map(
            evaluate_path, product(*(np.flatnonzero(np.isfinite(row)) for row in costs))
        )
    )
    assert model.characters.restore(pa.array([word])).to_pylist() == [best_text]


def test_flags_obfuscated_and_embedded_insults_but_not_benign_edge_cases(spark, model):
    toxic_texts = [
        generate_text_with_words(1_000, 80, INSULTS[:3]),
        generate_text_with_words(1_001, 80, ["1d10t", "s t u p i d", "looooser"]),
        f"{generate_prose('long', 30_000)} {generate_text_with_words(1_002, 80, INSULTS * 2)}",
        generate_text_with_words(1_004, 80, ["id iot", "stu pid", "los er"]),
    ]
    clean_texts = [
        generate_text_with_words(1_003, 80, HARMLESS_WORDS),
        generate_prose("long", 30_000),
        None,
        "",
        " \n",
        "1!" * 50_000,
        "\0 字 \U0001f600",
    ]
    scored_rows = (
        corpus(spark, toxic_texts + clean_texts)
        .select("doc_id", model.score())
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert sorted(
        doc_id for doc_id, score in scored_rows if score >= TOXICITY_THRESHOLD
    ) == [0, 1, 2, 3]


def test_empty_training_set_predicts_non_toxic(spark):
    score_col = fit_toxicity_model(documents(spark), make_labels_df(spark)).score()
    assert corpus(spark, ["any t3xt"]).select(score_col).first()[0] < TOXICITY_THRESHOLD
    assert documents(spark).select(score_col).isEmpty()


def test_per_class_recall_on_held_out_sample_documents(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    rows = scored_df.join(load_table(spark, data_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= 0.9
        )
