"""Tests for the PII classifier on held-out columns and empty or single-class training sets."""

import pytest

from tests.support import make_df
from wardstone.operators.pii_classifier import predict, train


def predict_pii_probabilities(spark, training_rows, column_names):
    schema = "column_name string, is_pii boolean"
    model = train(
        make_df(
            spark,
            ({"column_name": name, "is_pii": label} for name, label in training_rows),
            schema,
        )
    )
    predictions_df = predict(
        make_df(spark, ({"column_name": name} for name in column_names), schema), model
    )
    return dict(predictions_df.select("column_name", "pii_probability").collect())


def test_column_name_suffix_has_highest_weight(spark):
    training_rows = [("HOME_PHONE", True)] * 9 + [
        ("PHONE_CHECKED", False),
        ("QTY", False),
    ] * 3
    probs = predict_pii_probabilities(
        spark, training_rows, ["work_phone_2", "WORK_PHONE_CHECKED", "PHONE_EXTRA"]
    )
    assert (
        probs["work_phone_2"] > probs["PHONE_EXTRA"] > 0.5 > probs["WORK_PHONE_CHECKED"]
    )


@pytest.mark.parametrize(
    ("labeled", "share"), [([], 0), ([("A", False)], 0), ([("A", True)], 1)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labeled, share):
    assert predict_pii_probabilities(spark, labeled, ["A", "B_C", ""]) == {
        "A": share,
        "B_C": share,
        "": share,
    }
