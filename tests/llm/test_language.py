"""Test the language model's held-out accuracy, calibration and rejection of low-confidence predictions."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlake.llm import language, queries
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    add_colliding_columns,
)
from tests.support import assert_same_rows, fetch_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> language.LanguageModel:
    return language.fit(
        queries.read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(fetch_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    result = queries.language_predictions(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        >= 0.98
    )

    masked_lang = F.when(
        F.col("doc_id").isin([row.doc_id for row in result if row.held_out]), "xx"
    ).otherwise(F.col("lang"))
    masked_df = queries.read_table(spark, sample_dir, "documents").withColumns(
        {"lang": masked_lang, "source": F.lit("other")}
    )
    masked_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.language_predictions(spark, str(tmp_path)).collect(), result
    )


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(
    model, sample_dir
):
    words_sql = "SELECT string_split(text, ' ')[40] AS word, lang FROM documents WHERE doc_id % 2 = 1 AND word > 'A'"
    held_out = fetch_rows(sample_dir, words_sql)
    predictions, scores, accepted = model.predict(
        pa.array([word for word, _ in held_out])
    )
    correct = np.array(predictions.to_pylist()) == [lang for _, lang in held_out]
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.06)
    assert correct[accepted].mean() > correct.mean() > correct[~accepted].mean()


def test_handles_edge_case_rows(spark, model):
    german = "der und nicht ist die "
    english = "the of and with that "
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (None, "12 345 ½ -- 😀", "und"),
        (3, english, "en"),
        (3, english, "en"),
        (4, english * 50_000 + german * 200_000, "de"),
    ]
    result = language.detect_language(add_colliding_columns(table(spark, cases)), model)
    expected = [(doc_id, lang, lang != "und") for doc_id, _, lang in cases]
    assert_same_rows(
        result.select("doc_id", "language", "language_accepted").collect(), expected
    )
    assert_colliding_columns_preserved(result, "language")


def test_unknown_script_gets_a_prediction_but_is_rejected(model):
    (lang,), (score,), (accepted,) = model.predict(pa.array(["ภาษาไทย русский язык"]))
    assert lang.as_py() in model.languages and 0 < score < 1 and not accepted


def test_learns_rare_language_from_bounded_sample(spark):
    rows = [(f"the cat and the dog {n}", "en") for n in range(2000)]
    rows += [("один два три", "ru"), (None, "ru"), ("x", None)]
    model = language.fit(
        add_colliding_columns(table(spark, rows, "text string, lang string")),
        max_documents=20,
    )
    assert model.predict(pa.array(["три", "the dog"]))[0].to_pylist() == ["ru", "en"]


def test_language_is_undetermined_without_training_labels(spark):
    documents = table(spark, [("some text", None)], "text string, lang string")
    assert language.detect_language(documents, language.fit(documents)).first()[2:] == (
        "und",
        0,
        False,
    )
