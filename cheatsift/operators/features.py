"""Feature engineering for usable sessions: hourly rates, unit vectors and the train/test split."""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from cheatsift.conventions import LABELS, SEED, SESSION_KEY
from cheatsift.functions import vectors
from cheatsift.functions.scalars import SECONDS_PER_HOUR, hash_bucket
from cheatsift.operators.catalog import Catalog
from cheatsift.operators.labels import with_label
from cheatsift.operators.sessions import sessionize_with_counts, usable

TRAIN = "train"
TEST = "test"
TRAIN_PERCENT = 70


def build_labelled_sessions(
    events: DataFrame, catalog: Catalog, plugin_list: DataFrame
) -> DataFrame:
    """Return the usable sessions with their ``counts`` and ``label``."""
    return with_label(usable(sessionize_with_counts(events, catalog)), plugin_list)


def rate_vector() -> Column:
    """Return a usable session's events per hour online, in slot order."""
    return F.expr("transform(counts, n -> n / duration_h)")


def comparable_rate(count: Column) -> Column:
    """Compute an hourly rate with a single division of integers, so equal fractions compare equal.

    Dividing by ``duration_h`` rounds twice, so 2 events in 1.5 hours could differ from 4 in 3.
    """
    return count * SECONDS_PER_HOUR / F.col("online_s")


def build_rate_features(sessions: DataFrame) -> DataFrame:
    """Return labelled sessions with their hourly rates as ``features``."""
    return sessions.select(*SESSION_KEY, "label", rate_vector().alias("features"))


def build_unit_features(sessions: DataFrame) -> DataFrame:
    """Return labelled sessions with their L2-normalized rates as ``features``.

    Normalization cancels the duration, so the vector is computed directly from the counts. Sessions
    with proportional counts get bit-identical vectors, so no decision tree can split them.
    """
    proportions = vectors.scale_by_min_nonzero(F.col("counts")).alias("features")
    return _scale_to_unit_length(sessions.select(*SESSION_KEY, "label", proportions))


def normalize(examples: DataFrame) -> DataFrame:
    """Scale any finite ``features`` to unit L2 norm. Zero vectors are unchanged."""
    return _scale_to_unit_length(
        examples.withColumn("features", vectors.rescale_for_norm(F.col("features")))
    )


def _scale_to_unit_length(examples: DataFrame) -> DataFrame:
    normalizer = Normalizer(inputCol="features", outputCol="_unit")
    scaled = normalizer.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scaled.withColumn("features", vectors.entries("_unit")).drop("_unit")


def compute_action_rates(sessions: DataFrame) -> DataFrame:
    """Return one row per usable session and observed op, with ``slot``, ``cnt`` and ``rate``.

    The ``counts`` column may be an array or a map.
    """
    is_map = isinstance(sessions.schema["counts"].dataType, MapType)
    slot_counts = F.explode_outer("counts") if is_map else F.posexplode_outer("counts")
    exploded = sessions.select("*", slot_counts.alias("slot", "cnt")).drop("counts")
    return exploded.where(F.col("cnt") > 0).withColumn(
        "rate", F.col("cnt") / F.col("duration_h")
    )


def with_split(
    examples: DataFrame,
    keys: list[str] = SESSION_KEY,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` (train or test).

    The split is deterministic per key. ``randomSplit`` depends on the partitioning and could move
    rows between splits when a lost task is recomputed.
    """
    bucketed = examples.withColumn("bucket", hash_bucket(keys, seed, 100))
    split = F.when(F.col("bucket") < train_percent, TRAIN).otherwise(TEST)
    return bucketed.withColumn("split", split)


def class_counts(examples: DataFrame) -> DataFrame:
    """Compute the count and share of each label in each split. Always returns four rows."""

    def class_stats(split: str, label: float) -> Column:
        in_split = F.col("split") == split
        n_sessions = F.count_if(in_split & (F.col("label") == label))
        return F.struct(
            F.lit(split).alias("split"),
            F.lit(label).alias("label"),
            n_sessions.alias("n_sessions"),
            F.try_divide(n_sessions, F.count_if(in_split)).alias("share"),
        )

    stats = F.array(
        *(class_stats(split, label) for split in (TRAIN, TEST) for label in LABELS)
    )
    return examples.agg(stats.alias("cells")).select(F.inline("cells"))


def count_labels(examples: DataFrame) -> dict[float, int]:
    """Return the row count for each of the two labels."""
    counts = examples.agg(
        *(F.count_if(F.col("label") == label) for label in LABELS)
    ).first()
    return dict(zip(LABELS, counts, strict=True))
