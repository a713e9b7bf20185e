"""Deterministic random splits based on a hash of the record key and a seed.

Split and fold assignments are independent of row order, partitioning and task retries, and need
no shuffle or sort. Any 64-bit seed is valid, and different seeds produce independent splits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, shiftrightunsigned, when, xxhash64

from flowsieve.layout import TEST, TRAIN

DEFAULT_SEED = 333
REPEAT_SEEDS = tuple(range(1, 11))
TRAIN_SHARE = 0.7
N_FOLDS = 3


def validate_seed(seed: int) -> int:
    """Return the seed, or raise `ValueError` if it does not fit in a `bigint` column."""
    if not -(2**63) <= seed < 2**63:
        raise ValueError(f"the seed {seed} is not a signed 64-bit integer")
    return seed


def is_train(
    key: str, seed: int | Column = DEFAULT_SEED, train_fraction: float = TRAIN_SHARE
) -> Column:
    """Return true with probability `train_fraction`. The seed may vary per row."""
    return _hash_to_uniform(key, seed, "side") < train_fraction


def side(
    key: str, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_SHARE
) -> Column:
    """Assign 'train' with probability `train_fraction`, otherwise 'test'."""
    return when(is_train(key, seed, train_fraction), TRAIN).otherwise(TEST)


def fold(key: str, seed: int = DEFAULT_SEED, n_folds: int = N_FOLDS) -> Column:
    """Assign a fold uniformly from 0 to `n_folds` - 1, independent of the train/test split."""
    return (_hash_to_uniform(key, seed, "fold") * n_folds).cast("int")


def assign_train_fold(
    key: str, seed: int = DEFAULT_SEED, n_folds: int = N_FOLDS
) -> Column:
    """Return the fold for training records and null for test records."""
    return when(is_train(key, seed), fold(key, seed, n_folds))


def _hash_to_uniform(key: str, seed: int | Column, namespace: str) -> Column:
    """Map the key to a uniform value in [0, 1) using the top 53 bits of a salted hash."""
    if not isinstance(seed, Column):
        seed = lit(validate_seed(seed))
    salt = concat_ws(":", lit(namespace), seed)
    return shiftrightunsigned(xxhash64(salt, key), 11) / 2.0**53
