"""Save/load round-trip tests for rules, models and indexes, including those built on empty input."""

import random

import pytest
from py4j.protocol import Py4JJavaError

from songmart.llm import saving
from songmart.llm.byte_network import fit
from songmart.llm.decision_list import Condition, Rule
from songmart.llm.language import identify_languages, learn_languages
from songmart.llm.neighbours import build_index
from songmart.llm.quality_rules import QualityRules
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support.shops import rows_of


def test_rules_round_trip_and_cannot_be_overwritten(spark, tmp_path):
    conditions = Condition("digit_share", True, 1 / 3), Condition(
        "words_per_line", False, 2.5
    )
    rules = QualityRules(20, 60, (Rule(conditions), Rule(conditions[:1])))
    path = f"{tmp_path}/rules.json"
    saving.save_rules(spark, rules, path)
    with pytest.raises(Py4JJavaError, match="already exists"):
        saving.save_rules(spark, QualityRules(), path)
    assert saving.load_rules(spark, path) == rules


def test_network_round_trip_preserves_scores(spark, tmp_path):
    texts = [b"plain words", b"### $$$", b""]
    network = fit(texts[:1], texts[1:], steps=5, work=10**6, seed=0)
    saving.save_network(spark, network, f"{tmp_path}/network.npz")
    loaded = saving.load_network(spark, f"{tmp_path}/network.npz")
    assert loaded.probabilities(texts).tolist() == network.probabilities(texts).tolist()


@pytest.mark.parametrize(
    "taught", [[], ["12", None], ["ka lo mi", "ΟΔΟΣ é ßu", *EDGE_CASE_TEXTS]]
)
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, taught):
    model = learn_languages(make_documents(spark, taught, langs=("aa", "bb")))
    saving.save_languages(spark, model, f"{tmp_path}/languages.npz")
    loaded = saving.load_languages(spark, f"{tmp_path}/languages.npz")
    docs = make_documents(
        spark, [generate_text(random.Random(0), 30), *EDGE_CASE_TEXTS]
    )
    assert rows_of(identify_languages(docs, loaded)) == rows_of(
        identify_languages(docs, model)
    )


def test_rare_words_are_saved_with_the_language_model(spark, tmp_path):
    train_docs = make_documents(spark, ["ka ka ka lo", "ka mi"], langs=("aa", "bb"))
    saving.save_languages(
        spark, learn_languages(train_docs, max_entries=12), f"{tmp_path}/small.npz"
    )
    loaded = saving.load_languages(spark, f"{tmp_path}/small.npz")
    rows = rows_of(identify_languages(make_documents(spark, ["lo", "mi"]), loaded))
    assert rows == [(0, "aa", pytest.approx(4 / 5)), (1, "bb", pytest.approx(8 / 9))]
    assert identify_languages(make_documents(spark, []), loaded).isEmpty()


@pytest.mark.parametrize("size", [0, 120])
def test_index_round_trip_preserves_neighbours(spark, tmp_path, size):
    rng = random.Random(0)
    rows = [(vec_id, [rng.random() for _ in range(4)]) for vec_id in range(size)]
    embeddings = table(spark, rows, "vec_id long, embedding array<float>")
    index = build_index(embeddings)
    saving.save_index(spark, index, f"{tmp_path}/index")
    actual = rows_of(
        saving.load_index(spark, f"{tmp_path}/index").search(embeddings, ratio=1.5)
    )
    assert (
        actual == rows_of(index.search(embeddings, ratio=1.5))
        and len(actual) == 10 * size
    )
