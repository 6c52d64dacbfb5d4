"""Class balancing and nested stratified sampling of encoded training rows.

All randomness derives from a hash of the user id, so sample sizes are exact and recomputation is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fadeout.models.classifiers import MODEL_SEED
from fadeout.models.encoding import Encoder, partitions_for
from fadeout.models.neighbours import BLOCK_ROWS, with_neighbours
from fadeout.operators.skew import with_random_position
from fadeout.runtime import checkpoint


def shuffle_by_class(
    train: DataFrame, encoder: Encoder, seed: int = MODEL_SEED
) -> DataFrame:
    """Encode the rows, adding a random ``position`` within each class and the class size as ``n_rows``."""
    shuffled = with_random_position(encoder.encode(train), ["churned"], seed)
    return checkpoint(shuffled.repartition(partitions_for(encoder.n_usable), "user_id"))


def stratified_sample(shuffled: DataFrame, percent: int) -> DataFrame:
    """Sample a percentage of each class, rounded up. A larger sample contains every smaller one."""
    return shuffled.filter(f"100 * position < {percent} * n_rows")


def downsample(shuffled: DataFrame, encoder: Encoder) -> DataFrame:
    """Randomly downsample the majority class to the size of the minority class."""
    return shuffled.filter(
        col("position") < min(encoder.class_size(0), encoder.class_size(1))
    )


def upsample(shuffled: DataFrame, encoder: Encoder) -> DataFrame:
    """Balance the classes by duplicating minority rows evenly, assigning any remainder to random rows."""
    copies = _minority_seed_rows(shuffled, encoder).filter("n_extra > 0")
    copies = copies.withColumn("n_extra", expr("explode(sequence(1, n_extra))"))
    return shuffled.unionByName(copies.drop("n_extra"))


def smote(
    shuffled: DataFrame,
    encoder: Encoder,
    seed: int = MODEL_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Oversample the minority class by interpolating between nearest neighbours (Chawla et al., 2002).

    A single-row class has no neighbours, so its row is duplicated instead.
    """
    original = shuffled.select("churned", "inputs")
    n_minority, n_majority = sorted(map(encoder.class_size, (0, 1)))
    if n_minority in (0, n_majority):
        return original
    minority = _minority_seed_rows(shuffled, encoder).selectExpr(
        "position AS row_no", "churned", "inputs", "n_extra"
    )
    neighbour_sql = (
        f"neighbours[pmod(hash({seed}, row_no, turn), array_size(neighbours))].inputs"
    )
    return original.unionByName(
        with_neighbours(minority, seed, block_rows)
        .filter("n_extra > 0")
        .selectExpr("*", "explode(sequence(1, n_extra)) AS turn")
        .withColumn(
            "way", expr(f"pmod(xxhash64({seed}, row_no, turn), {2**32}) / {2**32}")
        )
        .selectExpr(
            "churned",
            f"zip_with(inputs, nvl({neighbour_sql}, inputs), (a, b) -> a + way * (b - a)) AS inputs",
        )
    )


def _minority_seed_rows(shuffled: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the minority rows with ``n_extra``, the number of rows to generate from each."""
    minority_label, majority_label = sorted((0, 1), key=encoder.class_size)
    n_to_generate = encoder.class_size(majority_label) - encoder.class_size(
        minority_label
    )
    n_per_row, remainder = divmod(
        n_to_generate, max(1, encoder.class_size(minority_label))
    )
    n_extra = expr(f"{n_per_row}L + int(position < {remainder})")
    return shuffled.filter(col("churned") == minority_label).withColumn(
        "n_extra", n_extra
    )
