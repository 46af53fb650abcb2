"""Tests for prediction by partial matching (PPM) and PPM-based language identification."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewarden.llm.language_id import LanguageModel
from tablewarden.llm.ppm import ContextTree, byte_ngrams
from tablewarden.llm.queries import predicted_languages, read_corpus_table
from tablewarden.llm.texts import Texts
from tablewarden.sources.literals import create_literal_df
from tests.helpers import row_multiset, rows

ENGLISH = (
    "the cat sat on the mat and then the other cat went with the dog to the house "
)
GERMAN = "die katze saß auf der matte und dann ging sie mit dem hund nach hause zurück "
LABELLED_SCHEMA = "lang string, text string, score string"


def build_context_tree(text, order):
    return ContextTree.from_counts(
        *np.unique(byte_ngrams(Texts(pa.array([text])), order), return_counts=True),
        order,
    )


def reference_ppm_bits(training, text, order):
    """Return the code length of ``text`` in bits, using a naive implementation of PPM method C with exclusion."""
    training, text, bits = (
        b" " * order + training.encode(),
        b" " * order + text.encode(),
        0.0,
    )
    for pos in range(order, len(text)):
        excluded = set()
        for depth in range(order, -1, -1):
            context = text[pos - depth : pos]
            counts = Counter(
                training[i]
                for i in range(order, len(training))
                if training[i - depth : i] == context
            )
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= (
                math.log2((counts[text[pos]] or len(counts)) / total) if counts else 0
            )
            if text[pos] in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(
    st.text("ab é", min_size=1, max_size=40),
    st.lists(st.text("abc é", min_size=1, max_size=9), min_size=1),
)
def test_code_lengths_match_reference_implementation(training, texts):
    for order in (0, 2, 6):
        actual = LanguageModel(
            order, {"x": build_context_tree(training, order)}
        ).code_lengths(Texts(pa.array(texts)))
        assert list(actual[0]) == pytest.approx(
            [reference_ppm_bits(training, text, order) for text in texts]
        )


@pytest.mark.parametrize("context", [b"th", b"zh", b"zz"])
def test_byte_probabilities_sum_to_one(context):
    bits = build_context_tree(ENGLISH, 2).code_lengths(
        (int.from_bytes(context) << 8) + np.arange(256)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    predictions_df = predicted_languages(spark, sample_dir)
    is_correct_df = (
        predictions_df.join(docs_df, "doc_id")
        .where("held_out")
        .select(F.col("lang") == F.col("lang_pred"))
    )
    assert np.mean(rows(is_correct_df)) > 0.98
    corrupted_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert row_multiset(predicted_languages(spark, str(tmp_path))) == row_multiset(
        predictions_df
    )


def test_handles_edge_case_rows(spark):
    training = [("en", ENGLISH)] * 2 + [
        ("de", GERMAN),
        ("at", GERMAN),
        (None, "zzz"),
        ("xx", None),
        ("xx", ""),
    ]
    model = LanguageModel.fit(
        create_literal_df(spark, [(*row, "clash") for row in training], LABELLED_SCHEMA)
    )
    assert list(model.trees) == ["at", "de", "en"]
    texts = [
        None,
        "",
        "12 + 3 😀",
        GERMAN,
        GERMAN + ENGLISH * 20_000,
        "the dog",
        "the dog",
        "完全に別の言語です",
    ]
    docs_df = create_literal_df(
        spark, [("fr", text, "clash") for text in texts], LABELLED_SCHEMA
    )
    predictions = rows(model.identify(docs_df).select("lang_pred", F.round("score", 3)))
    assert predictions[:7] == [("und", 0)] * 3 + [("at", 0.5)] + [("en", 1)] * 3
    assert rows(model.keep_identified(docs_df, min_score=0.6)) == [
        ("fr", text, "clash") for text in texts[4:7]
    ]


def test_sample_and_model_size_limits_retain_all_languages(spark):
    training = [("en", f"{i} {ENGLISH}", "") for i in range(1000)] + [
        ("de", GERMAN * 200, "")
    ]
    model = LanguageModel.fit(
        create_literal_df(spark, training, LABELLED_SCHEMA),
        sample_bytes=8000,
        max_grams=150,
    )
    assert sum(len(tree.levels[-1].grams) for tree in model.trees.values()) == 150
    assert 4000 < model.trees["en"].levels[0].totals[0] < 12_000 and "de" in model.trees


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = create_literal_df(spark, [], LABELLED_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert rows(model.identify(empty_df)) == []
    assert rows(model.identify(spark.sql("SELECT 'words' AS text")).drop("text")) == [
        ("und", 0, None)
    ]
