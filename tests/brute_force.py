"""Naive reference implementations of the library's calculations, for data that fits in memory."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.layout import FEATURE_COLUMNS
from flowsieve.plans import inputs_sql


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to about nine digits."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def load_labeled_records(folder: str) -> pd.DataFrame:
    """Load and label the records that have a class and finite features, indexed by record ID."""
    sql = (
        f"SELECT *, {inputs_sql.LABEL} AS label FROM connections"
        f" WHERE class_name IS NOT NULL AND {inputs_sql.ALL_FINITE}"
    )
    return run_sql(folder, sql).to_pandas().set_index("record_id").sort_index()


def load_valid_messages(folder: str) -> pd.DataFrame:
    """Load the distinct messages with 41 finite features, one column per feature, indexed by message ID."""
    columns = ", ".join(
        f"features[{i + 1}] AS {name}" for i, name in enumerate(FEATURE_COLUMNS)
    )
    sql = f"WITH {inputs_sql.MESSAGES_CTE} SELECT message_id, label, {columns} FROM messages"
    return run_sql(folder, sql).to_pandas().set_index("message_id").sort_index()


def to_features_and_labels(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (one row per record) and the label vector."""
    return pdf[list(FEATURE_COLUMNS)].to_numpy(), pdf["label"].to_numpy()


def collect_sorted_by_key(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Collect `df` to pandas, indexed and sorted by `keys`, which must be unique."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys), verify_integrity=True)
        .sort_index()
    )


def read_csv_folder(folder: Path, header: list[str]) -> list[list[str]]:
    """Read the rows of a folder's CSV files in filename order. Each file must start with `header`."""
    rows = []
    for file in sorted(folder.glob("*.csv")):
        file_header, *data_rows = csv.reader(file.read_text().splitlines())
        assert file_header == header
        rows += data_rows
    return rows


def auc(scores, labels) -> float | None:
    """Compute ROC AUC from the Mann-Whitney U statistic, using average ranks for ties."""
    is_positive = np.asarray(labels) == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (
        (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        if n_pos and n_neg
        else None
    )


def f1_score(scores, labels, threshold: float) -> float:
    y_pred = np.asarray(scores) >= threshold
    y_true = np.asarray(labels) == 1
    return 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())


def find_best_threshold(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    return max(
        np.unique(scores),
        key=lambda threshold: (f1_score(scores, labels, threshold), threshold),
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function for integer `dof`: a finite sum, plus erfc if `dof` is odd."""
    if dof == 0 or statistic == 0:
        return 1.0
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    terms = [
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    ]
    return math.fsum(terms) + dof % 2 * math.erfc(math.sqrt(half))


def chi_squared_p_values(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return each feature's Pearson chi-squared p-value against the labels. Values below 1e-12 become 0."""
    p_values = []
    for column in features.T + 0.0:
        observed, value_counts, class_counts = (
            Counter(zip(column, labels)),
            Counter(column),
            Counter(labels),
        )
        expected = {
            (v, c): value_counts[v] * class_counts[c] / len(labels)
            for v in value_counts
            for c in class_counts
        }
        statistic = math.fsum(
            (observed[cell] - e) ** 2 / e for cell, e in expected.items()
        )
        p_value = chi_squared_tail(
            statistic, (len(value_counts) - 1) * (len(class_counts) - 1)
        )
        p_values.append(0.0 if p_value < 1e-12 else p_value)
    return p_values


def feature_ranking(features: np.ndarray, labels: np.ndarray) -> list[int]:
    p_values = chi_squared_p_values(features, labels)
    return sorted(
        range(len(p_values)),
        key=lambda feature: (float(f"{p_values[feature]:.8e}"), feature),
    )


def log_odds(features: np.ndarray, intercept: float, weights) -> np.ndarray:
    return intercept + (features * np.asarray(weights)).sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def entropy(labels: np.ndarray) -> float:
    positive_rate = labels.mean()
    return -positive_rate * math.log(positive_rate) - (1 - positive_rate) * math.log(
        1 - positive_rate
    )


def objective(features, labels, intercept, weights, reg_param, elastic_net) -> float:
    scaled_weights = np.asarray(weights) * features.std(axis=0, ddof=1)
    penalty = (
        elastic_net * np.abs(scaled_weights).sum()
        + (1 - elastic_net) / 2 * (scaled_weights**2).sum()
    )
    return (
        log_loss(log_odds(features, intercept, weights), labels) + reg_param * penalty
    )


def fit_logistic_regression(
    features, labels, reg_param, elastic_net, steps=1500
) -> tuple[float, np.ndarray]:
    """Fit by accelerated proximal gradient descent and return the intercept and original-scale weights."""
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    std[np.ptp(features, axis=0) == 0] = np.inf
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
    penalty = reg_param * np.r_[0, np.ones(len(mean))]
    step_size = 1 / (np.linalg.norm(design, 2) ** 2 / (4 * len(labels)) + reg_param)
    coefs = lookahead = np.zeros(design.shape[1])
    for step in range(steps):
        gradient = (sigmoid(design @ lookahead) - labels) @ design / len(labels)
        updated = lookahead - step_size * (
            gradient + (1 - elastic_net) * penalty * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * elastic_net * penalty, 0
        )
        coefs, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - coefs
        )
    weights = coefs[1:] / std
    return coefs[0] - weights @ mean, weights


def apply_rules(rules: str, features: np.ndarray) -> int:
    """Predict one record's class from a tree's rule text, using indentation to follow branches."""
    skip_deeper_than = math.inf
    for line in rules.splitlines():
        indent = len(line) - len(line.lstrip())
        tokens = line.strip(" )").split()
        if indent > skip_deeper_than:
            continue
        if tokens[0] == "Predict:":
            return int(tokens[1])
        goes_left = features[int(tokens[2])] <= float(tokens[4])
        skip_deeper_than = math.inf if goes_left == (tokens[0] == "If") else indent
    raise AssertionError("no rule applies")
