"""Property-based tests that check invariants on generated rows."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarelab.operators.linear import fit_logistic
from rarelab.operators.roc import roc_auc
from rarelab.operators.sampling import train_test_split
from rarelab.operators.training import numeric_training_set
from rarelab.sources.csv_files import read_csv, write_csv
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows, pairwise_auc

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
labels = st.integers(0, 1)


@hypothesis_settings
@given(
    rows=st.lists(
        st.tuples(st.none() | st.integers(0, 9), st.none() | st.text(max_size=2)),
        min_size=20,
    )
)
def test_split_is_disjoint_and_exhaustive(spark, rows):
    splits = train_test_split(
        create_local_df(spark, rows, "n int, word string"), 0.5, seed=1
    )
    train, test = (Counter(split_df.collect()) for split_df in splits)
    assert train + test == Counter(rows) and not train & test


@hypothesis_settings
@given(rows=st.lists(st.tuples(st.floats(allow_nan=False), labels), min_size=20))
def test_auc_matches_pairwise_reference(spark, rows):
    auc = (
        roc_auc(create_local_df(spark, rows, "score double, label int"), "score")
        .first()
        .auc
    )
    assert auc == pytest.approx(pairwise_auc(*zip(*rows)))


@hypothesis_settings
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.text(), st.none() | st.floats(), st.none() | st.dates()
        ),
        min_size=20,
    )
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    schema = "words string, number double, day date"
    path = str(tmp_path_factory.mktemp("csv") / "table")
    write_csv(create_local_df(spark, rows, schema), path)
    assert_same_rows(
        read_csv(spark, path, schema, multiline=True).collect(), rows, tolerance=0
    )


@settings(hypothesis_settings, max_examples=3)
@given(rows=st.lists(st.tuples(st.integers(-50, 50), labels), min_size=10))
def test_flipping_labels_negates_coefficients(spark, rows):
    df = (
        create_local_df(spark, [*rows, (1, 0), (2, 1)], "x int, y int")
        .coalesce(1)
        .selectExpr("*", "1 - y AS flipped")
    )
    model, flipped_model = (
        fit_logistic(numeric_training_set(df, ["x"], label))
        for label in ("y", "flipped")
    )
    assert dict(model.terms()) == pytest.approx(
        {term: -value for term, value in flipped_model.terms()}, abs=1e-5
    )
