"""Train/test splits and cross-validation folds of exact size.

Both are returned as a column expression that compares a row's key with a few cutoff keys. The expression can be
applied without a join to any table with the same key and label columns, regardless of row order or partitioning.
Keys must be unique, and neither keys nor labels may be null.
"""

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

from cohortkit.functions.columns import recode
from cohortkit.functions.draws import DEFAULT_SEED, SeededRandom
from cohortkit.operators.ranking import (
    BLOCK,
    STRATUM,
    RankedStrata,
    assign_range_blocks,
)
from cohortkit.session import get_shuffle_partitions
from cohortkit.settings import validate_settings
from cohortkit.sources.scratch import checkpoint

TRAIN, TEST = "train", "test"

_MAX_BLOCK_BITS = 16


@dataclass(frozen=True)
class Holdout:
    """A train/test split. Sizes are keyed by class, or by the single key 0 if the split is not stratified."""

    is_test: Column
    train_sizes: Mapping[Hashable, int]
    test_sizes: Mapping[Hashable, int]

    @property
    def name(self) -> Column:
        """The split name of each row: ``train`` or ``test``."""
        return when(self.is_test, TEST).otherwise(TRAIN)

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(self.train_sizes.values())

    @property
    def n_test(self) -> int:
        """The number of test rows."""
        return sum(self.test_sizes.values())

    @property
    def n_rows(self) -> int:
        """The total number of training and test rows."""
        return self.n_train + self.n_test

    @property
    def trains_on_both_classes(self) -> bool:
        """Whether the training set contains exactly two classes."""
        return sum(size > 0 for size in self.train_sizes.values()) == 2

    @property
    def tests_on_both_classes(self) -> bool:
        """Whether the test set contains exactly two classes."""
        return sum(size > 0 for size in self.test_sizes.values()) == 2


@dataclass(frozen=True)
class Folds:
    """An assignment of rows to folds ``0..count-1``."""

    fold: Column
    count: int
    class_sizes: Mapping[Hashable, int]

    @property
    def n_rows(self) -> int:
        """The total number of rows across all folds."""
        return sum(self.class_sizes.values())

    @property
    def all_have_both_classes(self) -> bool:
        """Whether there are exactly two classes and every fold contains both."""
        return (
            len(self.class_sizes) == 2 and min(self.class_sizes.values()) >= self.count
        )


def train_test_split(
    df: DataFrame,
    key: str,
    test_size: float,
    seed: int = DEFAULT_SEED,
    stratify: str | None = None,
) -> Holdout:
    """Randomly assign exactly ``ceil(test_size * n)`` rows to the test set, stratified by ``stratify`` if given.

    The test rows of each class are those with the smallest hashes. Hashes are uniformly distributed, so their leading
    bits define evenly sized range blocks, and the cutoff can be found without shuffling the table.
    """
    validate_settings(test_size=test_size)
    return _sample_exact_fraction(
        df,
        key,
        Fraction(str(test_size)),
        SeededRandom(seed, [key]).bits("split"),
        stratify,
    )


def stratified_sample(
    df: DataFrame,
    key: str,
    label_col: str,
    fraction: Fraction,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``ceil(fraction * n)`` rows, stratified as in ``train_test_split`` but independently of it."""
    return df.where(
        _sample_exact_fraction(
            df, key, fraction, SeededRandom(seed, [key]).bits("sample"), label_col
        ).is_test
    )


def _sample_exact_fraction(
    df: DataFrame, key: str, fraction: Fraction, key_hash: Column, stratify: str | None
) -> Holdout:
    block_bits = min(
        (4 * get_shuffle_partitions(df.sparkSession)).bit_length(), _MAX_BLOCK_BITS
    )
    stratum = lit(0) if stratify is None else col(stratify)
    block = shiftright(key_hash, 64 - block_bits)
    hashed_df = df.select(
        stratum.alias(STRATUM),
        block.alias(BLOCK),
        key_hash.alias("draw"),
        col(key).alias("key"),
    )
    strata = RankedStrata(hashed_df, ["draw", "key"])

    class_sizes = strata.sizes
    test_sizes = apportion(math.ceil(fraction * sum(class_sizes.values())), class_sizes)
    cutoff_rows = strata.rows_at(
        (label, n_test) for label, n_test in test_sizes.items() if n_test
    )
    test_conditions = {
        label: (key_hash < cutoff.draw)
        | ((key_hash == cutoff.draw) & (col(key) <= cutoff.key))
        for (label, _), cutoff in cutoff_rows.items()
    }
    is_test = coalesce(recode(stratum, test_conditions), lit(False))
    return Holdout(
        is_test,
        {label: class_sizes[label] - test_sizes[label] for label in class_sizes},
        test_sizes,
    )


def assign_folds(df: DataFrame, key: str, label_col: str, n_folds: int = 5) -> Folds:
    """Split each class into ``n_folds`` contiguous folds, ordered by key.

    Fold sizes differ by at most one row, both overall and within each class.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {n_folds}")
    keys_df = df.select(col(label_col).alias(STRATUM), col(key).alias("key"))
    strata = RankedStrata(
        checkpoint(assign_range_blocks(keys_df, STRATUM, "key")), ["key"]
    )

    fold_ends = {
        label: list(accumulate(sizes[:-1]))
        for label, sizes in fold_sizes(strata.sizes, n_folds).items()
    }
    cutoff_rows = strata.rows_at(
        (label, end) for label in fold_ends for end in fold_ends[label] if end
    )

    def get_fold_index(label: Hashable) -> Column:
        return sum(
            (col(key) > cutoff_rows[label, end].key).cast("int") if end else lit(1)
            for end in fold_ends[label]
        )

    return Folds(
        recode(label_col, {label: get_fold_index(label) for label in fold_ends}).cast(
            "int"
        ),
        n_folds,
        strata.sizes,
    )


def apportion(total: int, class_sizes: Mapping[Hashable, int]) -> dict[Hashable, int]:
    """Allocate ``total`` in proportion to ``class_sizes`` by largest remainder. Ties favour the earlier class."""
    n_rows = sum(class_sizes.values())
    allocations = {label: total * size // n_rows for label, size in class_sizes.items()}
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: -(total * class_sizes[label] % n_rows)
    )
    for label in labels_by_remainder[: total - sum(allocations.values())]:
        allocations[label] += 1
    return allocations


def fold_sizes(
    class_sizes: Mapping[Hashable, int], n_folds: int
) -> dict[Hashable, list[int]]:
    """Return each class's row count per fold when all rows, ordered by class, are assigned round-robin."""
    sizes, n_assigned = {}, 0
    for label, size in class_sizes.items():
        sizes[label] = [
            size // n_folds + ((fold - n_assigned) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        n_assigned += size
    return sizes
