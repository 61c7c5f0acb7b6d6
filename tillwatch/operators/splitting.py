"""Deterministic splits and shuffles based on a hash of the row key, independent of file layout and input order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.features import is_normal
from tillwatch.operators.ordering import assign_row_numbers

SEED = 42
VALIDATION_PERCENT = 20


def with_split(
    payments: DataFrame, key: str = "transaction_id", seed: int = SEED
) -> DataFrame:
    """Add ``draw``, a seeded hash of the row key, and the ``split`` assignment.

    Normal payments are 'train' or 'validation'; fraudulent, unlabelled and unscorable ones are 'unused'.
    """
    train_or_validation = F.expr(
        f"if(pmod(draw, 100) < {VALIDATION_PERCENT}, 'validation', 'train')"
    )
    split = F.when(is_normal(payments), train_or_validation).otherwise("unused")
    return payments.withColumn("draw", F.xxhash64(F.lit(seed), key)).withColumn(
        "split", split
    )


def shuffled_batches(
    df: DataFrame,
    epochs: int,
    batch_size: int,
    key: str = "transaction_id",
    seed: int = SEED,
) -> DataFrame:
    """Shuffle the keys for each ``epoch`` and assign a ``batch_no``. Only an epoch's last batch may be partial."""
    epoch_keys = df.selectExpr(f"explode(sequence(1, {epochs})) AS epoch", key)
    # Pack the epoch above the random bits, because sorting on one key is much faster than on two.
    keyed_df = epoch_keys.withColumn(
        "draw",
        F.expr(f"epoch * {2**40} + pmod(xxhash64({seed}, epoch, {key}), {2**40})"),
    )
    numbered_df, n_rows = assign_row_numbers(keyed_df, ["draw", key], "place", start=0)
    return numbered_df.selectExpr(
        "epoch", key, f"place % {max(n_rows // epochs, 1)} DIV {batch_size} AS batch_no"
    )
